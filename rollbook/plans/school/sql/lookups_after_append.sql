WITH typed AS (
    SELECT * EXCLUDE (birth_date),
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS born,
           student_no IS NOT NULL AND course_no IS NOT NULL AND student_name IS NOT NULL
               AND length(student_name) <= 255 AND coalesce(length(email), 0) <= 65
               AND (birth_date IS NULL OR born IS NOT NULL) AS well_formed
    FROM student_intake
), all_students AS (
    SELECT student_no, student_name, email, false AS appended FROM students
    UNION ALL
    SELECT student_no, student_name, email, true FROM typed
    WHERE well_formed AND course_no IN (SELECT course_no FROM courses)
      AND (teacher_no IS NULL OR teacher_no IN (SELECT teacher_no FROM teachers))
), teacher_outcomes AS (
    WITH well_formed AS (
        SELECT * FROM teacher_intake WHERE length(teacher_name) <= 255 AND phone_no IS NOT NULL
    ), assessed AS (
        SELECT row_id, teacher_no,
               CASE WHEN teacher_name IS NULL OR phone_no IS NULL THEN 'missing_value'
                    WHEN length(teacher_name) > 255 THEN 'too_long'
                    WHEN teacher_no IN (SELECT teacher_no FROM teachers) OR EXISTS (
                        SELECT 1 FROM well_formed earlier
                        WHERE earlier.teacher_no = offer.teacher_no AND earlier.row_id < offer.row_id
                    ) THEN 'duplicate_key'
                    WHEN phone_no IN (SELECT phone_no FROM teachers) OR EXISTS (
                        SELECT 1 FROM well_formed earlier
                        WHERE earlier.phone_no = offer.phone_no AND earlier.row_id < offer.row_id
                    ) THEN 'duplicate_phone'
                    ELSE 'inserted' END AS outcome
        FROM teacher_intake offer
    ), in_use AS (
        SELECT teacher_no FROM teachers
        UNION ALL
        SELECT teacher_no FROM assessed WHERE outcome = 'inserted'
    )
    SELECT row_id,
           CASE WHEN outcome = 'inserted' THEN coalesce(
               teacher_no,
               (SELECT coalesce(max(teacher_no), 0) FROM in_use)
               + count(*) FILTER (outcome = 'inserted' AND teacher_no IS NULL) OVER (ORDER BY row_id)
           ) END AS teacher_no,
           outcome
    FROM assessed
), all_teachers AS (
    SELECT *, false AS appended FROM teachers
    UNION ALL
    SELECT teacher_outcomes.teacher_no, teacher_name, phone_no, true
    FROM teacher_intake JOIN teacher_outcomes USING (row_id) WHERE outcome = 'inserted'
)
SELECT 'students' AS table_name,
       translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lookup_value,
       student_no AS key_no, student_name AS name, appended
FROM all_students
WHERE lookup_value IN (
    SELECT translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM student_intake
)
UNION ALL
SELECT 'teachers', phone_no::VARCHAR, teacher_no, teacher_name, appended
FROM all_teachers
WHERE phone_no IN (SELECT phone_no FROM teacher_intake)
