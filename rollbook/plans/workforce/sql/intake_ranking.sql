WITH intake AS (
    SELECT dept_no, year(from_date)::INT AS year, count(*) AS quantity
    FROM dept_emp
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY quantity DESC) AS intake_rank FROM intake
