SELECT course_no, course_name, (end_date - start_date)::INT AS days FROM courses
