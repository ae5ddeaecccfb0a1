WITH yearly AS (
    SELECT dept_no, year(pay.from_date)::INT AS year, sum(salary) AS total, count(salary) AS amounts
    FROM dept_emp LEFT JOIN salaries pay USING (emp_no)
    GROUP BY ALL
)
SELECT dept_no, year AS salary_year,
       round(100 * sum(total) OVER so_far / sum(amounts) OVER so_far) / 100 AS avg_salary
FROM yearly
WINDOW so_far AS (PARTITION BY dept_no ORDER BY year NULLS FIRST)
