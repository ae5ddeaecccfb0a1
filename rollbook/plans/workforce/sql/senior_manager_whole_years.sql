WITH veterans AS (
    SELECT *, 2020 - year(hire_date) - (month(hire_date) > 6)::INT AS experience
    FROM employees
    WHERE hire_date <= DATE '2020-06-30'
    QUALIFY experience = max(experience) OVER ()
)
SELECT emp_no, dept_no, hire_date, last_name, experience
FROM veterans JOIN dept_manager USING (emp_no)
WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30'
ORDER BY emp_no, dept_no
LIMIT 1
