SELECT *, row_number() OVER (
    PARTITION BY dept_no ORDER BY from_date NULLS FIRST, emp_no, to_date NULLS FIRST
) AS term_no
FROM dept_manager
