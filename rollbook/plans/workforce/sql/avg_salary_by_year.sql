SELECT year(from_date)::INT AS salary_year,
       round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM salaries
WHERE from_date < DATE '2005-01-01'
GROUP BY ALL
ORDER BY ALL
