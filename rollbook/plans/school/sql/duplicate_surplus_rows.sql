SELECT student_no, row_number() OVER (PARTITION BY student_no) AS row_num
FROM students
QUALIFY row_num >= 2
