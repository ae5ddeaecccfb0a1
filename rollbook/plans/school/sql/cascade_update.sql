WITH teacher_usable AS (
    SELECT * FROM teacher_changes
    WHERE teacher_no IN (SELECT teacher_no FROM teachers)
      AND new_teacher_no IS NOT NULL
      AND new_teacher_no NOT IN (SELECT teacher_no FROM teachers)
    QUALIFY change_no = min(change_no) OVER (PARTITION BY teacher_no)
), teacher_moves AS (
    SELECT * FROM teacher_usable
    QUALIFY change_no = min(change_no) OVER (PARTITION BY new_teacher_no)
), course_usable AS (
    SELECT * FROM course_changes
    WHERE course_no IN (SELECT course_no FROM courses)
      AND new_course_no IS NOT NULL
      AND new_course_no NOT IN (SELECT course_no FROM courses)
    QUALIFY change_no = min(change_no) OVER (PARTITION BY course_no)
), course_moves AS (
    SELECT * FROM course_usable
    QUALIFY change_no = min(change_no) OVER (PARTITION BY new_course_no)
)
SELECT student_no,
       coalesce(new_teacher_no, students.teacher_no) AS teacher_no,
       coalesce(new_course_no, students.course_no) AS course_no,
       student_name, email, birth_date,
       students.teacher_no AS old_teacher_no, students.course_no AS old_course_no
FROM students LEFT JOIN teacher_moves USING (teacher_no) LEFT JOIN course_moves USING (course_no)
