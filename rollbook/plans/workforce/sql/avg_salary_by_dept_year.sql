SELECT dept_no, year(pay.from_date)::INT AS salary_year,
       round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM dept_emp JOIN salaries pay USING (emp_no)
GROUP BY ALL
