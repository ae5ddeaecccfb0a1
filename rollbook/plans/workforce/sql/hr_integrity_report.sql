WITH counted AS (
    SELECT 'salaries' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (person.emp_no IS NULL) AS unknown_employee,
           count(*) FILTER (from_date IS NULL OR to_date IS NULL) AS missing_bound,
           count(*) FILTER (to_date < from_date) AS reversed_period,
           count(*) FILTER (from_date < hire_date) AS before_hire,
           count(*) FILTER (salary IS NULL) AS missing_salary,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM salaries)) AS surplus_copy
    FROM salaries history LEFT JOIN employees person ON person.emp_no = history.emp_no
    UNION ALL BY NAME
    SELECT 'dept_emp' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (person.emp_no IS NULL) AS unknown_employee,
           count(*) FILTER (from_date IS NULL OR to_date IS NULL) AS missing_bound,
           count(*) FILTER (to_date < from_date) AS reversed_period,
           count(*) FILTER (from_date < hire_date) AS before_hire,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_emp)) AS surplus_copy
    FROM dept_emp history LEFT JOIN employees person ON person.emp_no = history.emp_no
    UNION ALL BY NAME
    SELECT 'dept_manager' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (person.emp_no IS NULL) AS unknown_employee,
           count(*) FILTER (from_date IS NULL OR to_date IS NULL) AS missing_bound,
           count(*) FILTER (to_date < from_date) AS reversed_period,
           count(*) FILTER (from_date < hire_date) AS before_hire,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_manager)) AS surplus_copy
    FROM dept_manager history LEFT JOIN employees person ON person.emp_no = history.emp_no
)
SELECT table_name, rule, violations, rows_checked
FROM counted UNPIVOT (violations FOR rule IN (
    unknown_employee, missing_bound, reversed_period, before_hire, missing_salary, surplus_copy
))
