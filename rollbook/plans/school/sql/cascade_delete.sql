WITH deleted_teachers AS (
    SELECT teacher_no FROM teacher_changes JOIN teachers USING (teacher_no)
    WHERE new_teacher_no IS NULL
), deleted_courses AS (
    SELECT course_no FROM course_changes JOIN courses USING (course_no)
    WHERE new_course_no IS NULL
)
SELECT * FROM students
ANTI JOIN deleted_teachers USING (teacher_no)
ANTI JOIN deleted_courses USING (course_no)
