SELECT * FROM employees ORDER BY hire_date DESC NULLS LAST, emp_no
