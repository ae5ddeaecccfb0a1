SELECT emp_no, dept_no, from_date - hire_date AS days
FROM dept_manager JOIN employees USING (emp_no)
