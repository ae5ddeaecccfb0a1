SELECT student_no, course_no,
       CASE WHEN birth_date <= start_date THEN
           year(start_date) - year(birth_date)
           - (strftime(start_date, '%m%d') < strftime(birth_date, '%m%d'))::INT
       END::INT AS age
FROM students JOIN courses USING (course_no)
