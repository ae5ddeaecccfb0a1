SELECT * FROM dept_emp SEMI JOIN dept_manager USING (emp_no, dept_no)
