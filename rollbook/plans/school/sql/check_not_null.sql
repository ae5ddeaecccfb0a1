SELECT 'student_intake' AS table_name, row_id, 'student_no' AS column_name
FROM student_intake WHERE student_no IS NULL
UNION ALL
SELECT 'student_intake', row_id, 'course_no' FROM student_intake WHERE course_no IS NULL
UNION ALL
SELECT 'student_intake', row_id, 'student_name' FROM student_intake WHERE student_name IS NULL
UNION ALL
SELECT 'teacher_intake', row_id, 'teacher_name' FROM teacher_intake WHERE teacher_name IS NULL
UNION ALL
SELECT 'teacher_intake', row_id, 'phone_no' FROM teacher_intake WHERE phone_no IS NULL
