WITH earliest AS (
    SELECT *
    FROM dept_manager JOIN employees USING (emp_no)
    WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30'
    QUALIFY hire_date = min(hire_date) OVER ()
)
SELECT emp_no, dept_no, hire_date, last_name,
       round(10000::BIGINT * (DATE '2020-06-30' - hire_date) / 365) / 10000 AS experience
FROM earliest
