WITH covered AS (
    SELECT emp_no, from_date, to_date,
           max(to_date) OVER (
               PARTITION BY emp_no ORDER BY from_date, to_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS covered_until
    FROM salaries
    WHERE from_date <= to_date
)
SELECT *, CASE WHEN from_date < covered_until THEN 'overlap' ELSE 'gap' END AS problem
FROM covered
WHERE from_date - covered_until NOT IN (0, 1)
