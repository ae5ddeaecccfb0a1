WITH posts AS (
    SELECT emp_no, count(*) AS held FROM dept_emp
    WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30'
    GROUP BY emp_no
), pay AS (
    SELECT emp_no, count(*) AS paid FROM salaries
    WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30'
    GROUP BY emp_no
)
SELECT emp_no, coalesce(held, 0) AS assignments, coalesce(paid, 0) AS pay_records,
       CASE WHEN paid IS NULL THEN 'unpaid'
            WHEN held IS NULL THEN 'unassigned'
            ELSE 'counted_often' END AS problem
FROM posts FULL JOIN pay USING (emp_no)
WHERE assignments * pay_records <> 1
