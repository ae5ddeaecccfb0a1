SELECT * FROM salaries
WHERE salary IS NOT NULL
ORDER BY salary DESC, emp_no, from_date NULLS FIRST, to_date NULLS FIRST
LIMIT 10
