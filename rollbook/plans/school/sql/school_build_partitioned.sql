WITH variants AS (
    SELECT DISTINCT * FROM students
    WHERE length(student_name) <= 255 AND coalesce(length(email), 0) <= 65
      AND birth_date IS NOT NULL
)
SELECT *, 'p' || least(greatest(coalesce(year(birth_date), 0) - 1997, 0), 6) AS partition_name
FROM variants
QUALIFY count(*) OVER (PARTITION BY student_no, birth_date) = 1
