SELECT emp_no, concat_ws(' ', first_name, last_name) AS full_name FROM employees
