WITH sizes AS (
    SELECT dept_no, count(*) AS emp_quantity, (sum(count(*)) OVER () // 9)::BIGINT AS ninth
    FROM dept_emp
    WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30'
    GROUP BY dept_no
), by_rule AS (
    SELECT 'fixed' AS rule, 15000 AS threshold, dept_no, emp_quantity FROM sizes
    UNION ALL
    SELECT 'relative', ninth, dept_no, emp_quantity FROM sizes
)
SELECT * FROM by_rule WHERE emp_quantity > threshold
