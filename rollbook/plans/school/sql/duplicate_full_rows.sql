SELECT *, count(*) AS copies FROM students GROUP BY ALL HAVING copies > 1
