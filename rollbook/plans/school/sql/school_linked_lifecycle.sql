WITH typed AS (
    SELECT * EXCLUDE (birth_date),
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS born,
           student_no IS NOT NULL AND course_no IS NOT NULL AND student_name IS NOT NULL
               AND length(student_name) <= 255 AND coalesce(length(email), 0) <= 65
               AND (birth_date IS NULL OR born IS NOT NULL) AS well_formed
    FROM student_intake
), built_teachers AS (
    SELECT * FROM teachers WHERE length(teacher_name) <= 255
), built_courses AS (
    SELECT * FROM courses WHERE length(course_name) <= 255
), kept_teachers AS (
    SELECT * FROM built_teachers
    WHERE teacher_no NOT IN (SELECT teacher_no FROM teacher_changes WHERE new_teacher_no IS NULL)
), teacher_requests AS (
    SELECT * FROM teacher_changes
    WHERE teacher_no IN (SELECT teacher_no FROM kept_teachers)
      AND new_teacher_no NOT IN (SELECT teacher_no FROM kept_teachers)
    QUALIFY change_no = min(change_no) OVER (PARTITION BY teacher_no)
), teacher_moves AS (
    SELECT * FROM teacher_requests
    QUALIFY change_no = min(change_no) OVER (PARTITION BY new_teacher_no)
), final_teachers AS (
    SELECT teacher_no AS old_no, coalesce(new_teacher_no, teacher_no) AS final_no, teacher_name
    FROM kept_teachers LEFT JOIN teacher_moves USING (teacher_no)
), teacher_holders AS (
    SELECT false AS late, old_no AS written_no, final_no, teacher_name FROM final_teachers
    UNION ALL
    SELECT true, final_no, final_no, teacher_name FROM final_teachers
), kept_courses AS (
    SELECT * FROM built_courses
    WHERE course_no NOT IN (SELECT course_no FROM course_changes WHERE new_course_no IS NULL)
), course_requests AS (
    SELECT * FROM course_changes
    WHERE course_no IN (SELECT course_no FROM kept_courses)
      AND new_course_no NOT IN (SELECT course_no FROM kept_courses)
    QUALIFY change_no = min(change_no) OVER (PARTITION BY course_no)
), course_moves AS (
    SELECT * FROM course_requests
    QUALIFY change_no = min(change_no) OVER (PARTITION BY new_course_no)
), final_courses AS (
    SELECT course_no AS old_no, coalesce(new_course_no, course_no) AS final_no, course_name
    FROM kept_courses LEFT JOIN course_moves USING (course_no)
), course_holders AS (
    SELECT false AS late, old_no AS written_no, final_no, course_name FROM final_courses
    UNION ALL
    SELECT true, final_no, final_no, course_name FROM final_courses
), offered AS (
    SELECT false AS late, * FROM students
    WHERE length(student_name) <= 255 AND coalesce(length(email), 0) <= 65
    UNION ALL
    SELECT sent_at >= TIMESTAMP '2024-09-01', student_no, teacher_no, course_no, student_name, email, born
    FROM typed WHERE well_formed
)
SELECT student_no, teacher.final_no AS teacher_no, course.final_no AS course_no,
       student_name, email, birth_date, teacher_name, course_name
FROM offered
JOIN course_holders course ON course.late = offered.late AND course.written_no = offered.course_no
LEFT JOIN teacher_holders teacher
    ON teacher.late = offered.late AND teacher.written_no = offered.teacher_no
WHERE offered.teacher_no IS NULL OR teacher.final_no IS NOT NULL
