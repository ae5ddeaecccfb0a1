SELECT DISTINCT dept_no, emp_no FROM dept_emp
