WITH steps AS (
    SELECT emp_no, from_date, max(salary) AS salary
    FROM salaries
    WHERE salary IS NOT NULL AND from_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER career AS record_no,
       salary::BIGINT - lag(salary) OVER career AS raise_amount,
       (from_date - lag(from_date) OVER career)::INT AS days_since_previous,
       arg_max(salary, from_date) OVER (PARTITION BY emp_no) AS last_salary
FROM steps
WINDOW career AS (PARTITION BY emp_no ORDER BY from_date)
