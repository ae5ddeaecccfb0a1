WITH typed AS (
    SELECT * EXCLUDE (birth_date),
           birth_date AS birth_text,
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS birth_date
    FROM student_intake
), winners AS (
    SELECT student_no, teacher_no, course_no, student_name, email, birth_date
    FROM typed
    WHERE student_no IS NOT NULL AND course_no IS NOT NULL AND birth_date IS NOT NULL
      AND length(student_name) <= 255 AND coalesce(length(email), 0) <= 65
    QUALIFY row_number() OVER (
        PARTITION BY student_no, birth_date ORDER BY sent_at DESC, row_id DESC
    ) = 1
)
SELECT *, 'kept' AS origin FROM students ANTI JOIN winners USING (student_no, birth_date)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN students USING (student_no, birth_date)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN students USING (student_no, birth_date)
