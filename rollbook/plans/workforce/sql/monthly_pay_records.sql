SELECT emp_no, from_date, round(100 * salary::BIGINT / 12) / 100 AS month_salary FROM salaries
