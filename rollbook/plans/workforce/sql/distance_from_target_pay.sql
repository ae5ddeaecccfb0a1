SELECT emp_no, from_date, salary, abs(salary::BIGINT - 75000) AS distance FROM salaries
