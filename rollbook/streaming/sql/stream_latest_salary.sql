SELECT emp_no, change_no, salary, from_date, count(*) OVER (PARTITION BY emp_no) AS notices
FROM (SELECT DISTINCT * FROM salary_changes WHERE salary IS NOT NULL AND from_date IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY emp_no ORDER BY from_date DESC, recorded_at DESC, change_no DESC
) = 1
