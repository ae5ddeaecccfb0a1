SELECT student_no, course_no, teacher_no, teacher_name, phone_no
FROM students LEFT JOIN teachers USING (teacher_no)
