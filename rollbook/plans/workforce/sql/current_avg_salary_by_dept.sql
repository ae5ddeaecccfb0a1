WITH pairs AS (
    SELECT emp_no, dept_no, salary
    FROM dept_emp post JOIN salaries pay USING (emp_no)
    WHERE post.from_date <= DATE '2020-06-30' AND post.to_date >= DATE '2020-06-30'
      AND pay.from_date <= DATE '2020-06-30' AND pay.to_date >= DATE '2020-06-30'
)
SELECT dept_no, round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM pairs
GROUP BY dept_no
ORDER BY dept_no
