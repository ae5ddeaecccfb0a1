WITH pairs AS (
    SELECT emp_no, dept_no, salary
    FROM dept_emp post JOIN salaries pay USING (emp_no)
    WHERE post.from_date <= DATE '2020-06-30' AND post.to_date >= DATE '2020-06-30'
      AND pay.from_date <= DATE '2020-06-30' AND pay.to_date >= DATE '2020-06-30'
      AND salary IS NOT NULL
), costed AS (
    SELECT *, sum(cents) OVER (PARTITION BY dept_no ORDER BY cents) AS cents_so_far
    FROM (SELECT *, round(100 * salary::BIGINT / 12)::BIGINT AS cents FROM pairs)
)
SELECT dept_no, emp_no, cents / 100 AS month_salary, cents_so_far / 100 AS cum_sum
FROM costed
