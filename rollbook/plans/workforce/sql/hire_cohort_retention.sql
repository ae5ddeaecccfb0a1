WITH numbered AS (
    SELECT emp_no, hire_date, unnest(generate_series(1, 2020 - year(hire_date)))::INT AS anniversary
    FROM employees
), dated AS (
    SELECT *, make_date(year(hire_date) + anniversary, month(hire_date), 1)
              + (day(hire_date) - 1)::INT AS falls_on
    FROM numbered
), checked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM dept_emp
        WHERE dept_emp.emp_no = dated.emp_no AND falls_on BETWEEN from_date AND to_date
    ) AS present
    FROM dated
    WHERE falls_on <= DATE '2020-06-30'
)
SELECT year(hire_date)::INT AS hire_year, anniversary, count(*) AS people,
       count(*) FILTER (present) AS retained, count(*) FILTER (present) / count(*) AS retention
FROM checked
GROUP BY ALL
