SELECT *, to_date = DATE '9999-01-01' AS is_open, nullif(to_date, DATE '9999-01-01') AS ended_on
FROM dept_emp
