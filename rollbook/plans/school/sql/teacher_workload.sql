SELECT teacher_no, teacher_name, count(student_no) AS enrolments,
       count(DISTINCT student_no) AS student_count, count(DISTINCT course_no) AS course_count,
       min(start_date) AS first_start, max(end_date) AS last_end
FROM teachers LEFT JOIN students USING (teacher_no) LEFT JOIN courses USING (course_no)
GROUP BY ALL
