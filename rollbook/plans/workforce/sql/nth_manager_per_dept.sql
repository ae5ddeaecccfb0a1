WITH second_terms AS (
    SELECT * FROM dept_manager
    QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY from_date NULLS FIRST, emp_no) = 2
)
SELECT emp_no, concat_ws(' ', first_name, last_name) AS full_name, dept_no,
       from_date AS manager_promotion, hire_date
FROM second_terms JOIN employees USING (emp_no)
