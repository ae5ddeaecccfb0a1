SELECT course_no, count(*) AS enrolments, count(teacher_no) AS with_teacher,
       count(email) AS with_email
FROM students
GROUP BY course_no
