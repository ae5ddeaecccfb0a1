WITH typed AS (
    SELECT * EXCLUDE (birth_date),
           birth_date AS birth_text,
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS birth_date
    FROM student_intake
)
SELECT student_no, teacher_no, course_no, student_name, email, birth_date FROM typed
