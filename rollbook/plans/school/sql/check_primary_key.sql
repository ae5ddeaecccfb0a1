WITH key_values AS (
    SELECT 'students' AS table_name, student_no AS key_no, birth_date,
           student_no IS NULL OR birth_date IS NULL AS has_null
    FROM students
    UNION ALL
    SELECT 'teachers', teacher_no, NULL, teacher_no IS NULL FROM teachers
    UNION ALL
    SELECT 'teachers', teacher_no, NULL, teacher_no IS NULL FROM teacher_intake
)
SELECT table_name, key_no, birth_date, count(*) AS row_count,
       CASE WHEN has_null THEN 'null_key' ELSE 'repeated_key' END AS problem
FROM key_values
GROUP BY table_name, key_no, birth_date, has_null
HAVING has_null OR row_count > 1
