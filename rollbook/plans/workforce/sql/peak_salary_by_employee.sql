SELECT emp_no, max(salary) AS peak_salary, max(from_date) AS latest_change
FROM salaries
GROUP BY emp_no
