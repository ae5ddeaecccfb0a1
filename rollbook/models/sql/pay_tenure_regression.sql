WITH pairs AS (
    SELECT emp_no, dept_no, salary
    FROM dept_emp post JOIN salaries pay USING (emp_no)
    WHERE post.from_date <= DATE '2020-06-30' AND post.to_date >= DATE '2020-06-30'
      AND pay.from_date <= DATE '2020-06-30' AND pay.to_date >= DATE '2020-06-30'
      AND salary IS NOT NULL
), points AS (
    SELECT dept_no, salary, (DATE '2020-06-30' - hire_date) / 365 AS service
    FROM pairs JOIN employees USING (emp_no)
    WHERE hire_date IS NOT NULL
)
SELECT dept_no, count(*) AS pairs,
       regr_slope(salary, service) AS slope,
       regr_intercept(salary, service) AS intercept,
       CASE WHEN min(salary) < max(salary) THEN regr_r2(salary, service) END AS r_squared
FROM points
GROUP BY dept_no
HAVING min(service) < max(service)
