WITH pairs AS (
    SELECT emp_no, dept_no, salary
    FROM dept_emp post JOIN salaries pay USING (emp_no)
    WHERE post.from_date <= DATE '2020-06-30' AND post.to_date >= DATE '2020-06-30'
      AND pay.from_date <= DATE '2020-06-30' AND pay.to_date >= DATE '2020-06-30'
      AND salary IS NOT NULL
)
SELECT dept_no, emp_no, salary,
       round(100 * sum(salary) OVER dept / count(*) OVER dept) / 100 AS avg_salary,
       dense_rank() OVER (dept ORDER BY salary DESC) AS pay_rank,
       rank() OVER (dept ORDER BY salary) - 1 AS paid_less
FROM pairs
WINDOW dept AS (PARTITION BY dept_no)
