WITH entries AS (
    SELECT DISTINCT emp_no, from_date, dept_no FROM dept_emp WHERE from_date IS NOT NULL
), steps AS (
    SELECT *, lag(dept_no) OVER (PARTITION BY emp_no ORDER BY from_date, dept_no) AS from_dept
    FROM entries
)
SELECT year(from_date)::INT AS move_year, from_dept, dept_no AS to_dept,
       count(*) AS moves, count(DISTINCT emp_no) AS people
FROM steps
WHERE from_dept <> dept_no
GROUP BY ALL
