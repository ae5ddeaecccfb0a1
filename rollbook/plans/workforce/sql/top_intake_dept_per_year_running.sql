WITH winners AS (
    SELECT year(from_date)::INT AS year, dept_no, count(*) AS quantity
    FROM dept_emp
    GROUP BY 1, 2
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY year(from_date)::INT)
), yearly AS (
    SELECT dept_no, year(pay.from_date)::INT AS year, sum(salary) AS total, count(salary) AS amounts
    FROM dept_emp JOIN salaries pay USING (emp_no)
    GROUP BY ALL
), running AS (
    SELECT dept_no, year,
           round(100 * sum(total) OVER so_far / sum(amounts) OVER so_far) / 100 AS avg_salary
    FROM yearly
    WINDOW so_far AS (PARTITION BY dept_no ORDER BY year NULLS FIRST)
)
SELECT year, dept_no, quantity, avg_salary
FROM winners LEFT JOIN running USING (dept_no, year)
