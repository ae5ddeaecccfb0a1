SELECT emp_no, year(hire_date)::INT AS hire_year FROM employees
