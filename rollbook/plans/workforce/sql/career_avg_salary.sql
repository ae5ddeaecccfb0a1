SELECT DISTINCT emp_no, from_date,
       round(100 * sum(salary) OVER so_far / count(salary) OVER so_far) / 100 AS avg_salary
FROM salaries
WHERE from_date IS NOT NULL
WINDOW so_far AS (PARTITION BY emp_no ORDER BY from_date)
