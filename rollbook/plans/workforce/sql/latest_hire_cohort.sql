SELECT * FROM employees WHERE year(hire_date) = (SELECT year(max(hire_date)) FROM employees)
