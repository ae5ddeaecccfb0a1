SELECT course_no, student_no, student_name, course_name, start_date
FROM students JOIN courses USING (course_no)
