WITH pairs AS (
    SELECT emp_no, dept_no, salary
    FROM dept_emp post JOIN salaries pay USING (emp_no)
    WHERE post.from_date <= DATE '2020-06-30' AND post.to_date >= DATE '2020-06-30'
      AND pay.from_date <= DATE '2020-06-30' AND pay.to_date >= DATE '2020-06-30'
      AND salary IS NOT NULL
), means AS (
    SELECT dept_no, sum(salary) AS total, count(*) AS amounts FROM pairs GROUP BY dept_no
)
SELECT DISTINCT emp_no, dept_no, salary,
       round(10000 * total / amounts) / 10000 AS avg_salary,
       round(100 * abs(salary * amounts - total) / amounts) / 100 AS difference
FROM pairs JOIN means USING (dept_no)
ORDER BY difference DESC, emp_no, dept_no, salary
LIMIT 10
