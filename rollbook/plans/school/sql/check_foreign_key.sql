SELECT student_no, 'teacher_no' AS column_name, teacher_no AS missing_no
FROM students ANTI JOIN teachers USING (teacher_no)
WHERE teacher_no IS NOT NULL
UNION ALL
SELECT student_no, 'course_no', course_no FROM students ANTI JOIN courses USING (course_no)
