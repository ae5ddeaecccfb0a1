SELECT * FROM salaries WHERE salary > 50000 AND salary <= 100000 AND to_date = DATE '9999-01-01'
