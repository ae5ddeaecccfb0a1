SELECT dept_no, count(*) AS terms FROM dept_manager GROUP BY dept_no HAVING count(*) > 3
