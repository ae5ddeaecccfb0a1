WITH winners AS (
    SELECT year(from_date)::INT AS year, dept_no, count(*) AS quantity
    FROM dept_emp
    GROUP BY 1, 2
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY year(from_date)::INT)
), yearly AS (
    SELECT dept_no, year(pay.from_date)::INT AS year, sum(salary) AS total, count(salary) AS amounts
    FROM dept_emp JOIN salaries pay USING (emp_no)
    GROUP BY ALL
)
SELECT year AS report_year, dept_no, round(100 * total / amounts) / 100 AS avg_salary,
       quantity AS max_quant
FROM winners JOIN yearly USING (dept_no, year)
ORDER BY report_year, dept_no
