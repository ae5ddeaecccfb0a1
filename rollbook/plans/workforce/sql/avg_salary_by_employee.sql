SELECT emp_no, round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM salaries
GROUP BY emp_no
