SELECT dept_no, year(from_date)::INT AS year, count(*) AS quantity
FROM dept_emp
GROUP BY ALL
