WITH veterans AS (
    SELECT *, 2020 - year(hire_date) - (month(hire_date) > 6)::INT AS experience
    FROM employees
    WHERE hire_date <= DATE '2020-06-30'
    QUALIFY experience = max(experience) OVER ()
)
SELECT emp_no, concat_ws(' ', first_name, last_name) AS full_name,
       dept_no, hire_date, salary, experience
FROM veterans JOIN dept_manager term USING (emp_no) JOIN salaries pay USING (emp_no)
WHERE term.from_date <= DATE '2020-06-30' AND term.to_date >= DATE '2020-06-30'
  AND pay.from_date <= DATE '2020-06-30' AND pay.to_date >= DATE '2020-06-30'
ORDER BY emp_no, dept_no, salary NULLS LAST
LIMIT 1
