WITH intake AS (
    SELECT dept_no, year(from_date)::INT AS year, count(*) AS quantity FROM dept_emp GROUP BY ALL
), appointed AS (
    SELECT dept_no, year(from_date)::INT AS year, count(*) AS appointments
    FROM dept_manager
    GROUP BY ALL
)
SELECT * FROM intake LEFT JOIN appointed USING (dept_no, year)
