SELECT year(from_date)::INT AS salary_year,
       round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM salaries
GROUP BY ALL
