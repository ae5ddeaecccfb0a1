SELECT *, 'p' || least(greatest(coalesce(year(birth_date), 0) - 1997, 0), 6) AS partition_name
FROM students
