WITH candidates AS (
    SELECT emp_no, last_name, salary, hire_date,
           max(term.from_date) OVER (PARTITION BY emp_no) AS appointed
    FROM dept_manager term JOIN employees USING (emp_no) JOIN salaries pay USING (emp_no)
    WHERE term.from_date <= DATE '2020-06-30' AND term.to_date >= DATE '2020-06-30'
      AND pay.from_date <= DATE '2020-06-30' AND pay.to_date >= DATE '2020-06-30'
)
SELECT emp_no, last_name, salary, hire_date,
       round(10000::BIGINT * (DATE '2020-06-30' - appointed) / 365) / 10000 AS as_manager,
       round(10000::BIGINT * (DATE '2020-06-30' - hire_date) / 365) / 10000 AS total_experience
FROM candidates
QUALIFY total_experience = max(total_experience) OVER ()
