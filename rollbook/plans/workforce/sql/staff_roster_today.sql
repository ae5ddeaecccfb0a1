WITH clock AS (SELECT epoch_ms(epoch_ms(now()))::DATE AS today), pay AS (
    SELECT emp_no, salary FROM salaries
    WHERE (SELECT today FROM clock) BETWEEN from_date AND to_date
)
SELECT emp_no, concat_ws(' ', first_name, last_name) AS full_name, dept_no, salary
FROM dept_emp JOIN employees USING (emp_no) LEFT JOIN pay USING (emp_no)
WHERE (SELECT today FROM clock) BETWEEN from_date AND to_date
