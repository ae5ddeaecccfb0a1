WITH measured AS (
    SELECT 'student_intake' AS table_name, row_id, 'student_name' AS column_name,
           length(student_name)::INT AS char_count, 255 AS max_length
    FROM student_intake
    UNION ALL
    SELECT 'student_intake', row_id, 'email', length(email)::INT, 65 FROM student_intake
    UNION ALL
    SELECT 'teacher_intake', row_id, 'teacher_name', length(teacher_name)::INT, 255
    FROM teacher_intake
)
SELECT * FROM measured WHERE char_count > max_length
