SELECT * FROM students WHERE student_no = (SELECT min(student_no) FROM students)
