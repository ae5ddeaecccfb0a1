SELECT emp_no, salary, year(from_date)::INT AS salary_year,
       round(100 * sum(salary) OVER same_year / count(salary) OVER same_year) / 100 AS avg_salary
FROM salaries
WINDOW same_year AS (PARTITION BY year(from_date))
