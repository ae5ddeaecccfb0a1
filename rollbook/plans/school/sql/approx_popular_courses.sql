SELECT course_no, count(*) AS enrolments_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM students
GROUP BY course_no
QUALIFY enrolments_estimate * 500 >= total_rows
