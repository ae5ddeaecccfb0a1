SELECT * FROM teachers ORDER BY teacher_no LIMIT 10
