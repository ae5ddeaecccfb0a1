WITH stored_teachers AS (
    SELECT * FROM teachers WHERE length(teacher_name) <= 255
), stored_courses AS (
    SELECT * FROM courses WHERE length(course_name) <= 255
)
SELECT students.*, teacher_name, course_name
FROM students JOIN stored_courses USING (course_no) LEFT JOIN stored_teachers USING (teacher_no)
WHERE length(student_name) <= 255 AND coalesce(length(email), 0) <= 65
  AND (students.teacher_no IS NULL OR teacher_name IS NOT NULL)
