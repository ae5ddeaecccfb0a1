WITH typed AS (
    SELECT * EXCLUDE (birth_date),
           birth_date AS birth_text,
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS birth_date
    FROM student_intake
), assessed AS (
    SELECT *,
           CASE WHEN student_no IS NULL OR course_no IS NULL OR student_name IS NULL
                    THEN 'missing_value'
                WHEN length(student_name) > 255 OR length(email) > 65 THEN 'too_long'
                WHEN birth_text IS NOT NULL AND birth_date IS NULL THEN 'bad_date'
                WHEN course_no NOT IN (SELECT course_no FROM courses) THEN 'unknown_course'
                WHEN teacher_no IS NOT NULL AND teacher_no NOT IN (SELECT teacher_no FROM teachers)
                    THEN 'unknown_teacher'
                ELSE 'inserted' END AS outcome
    FROM typed
)
SELECT row_id, student_no, CASE WHEN outcome = 'inserted' THEN birth_date END AS birth_date, outcome
FROM assessed
