WITH typed AS (
    SELECT * EXCLUDE (birth_date),
           birth_date AS birth_text,
           CASE WHEN regexp_full_match(birth_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(birth_date AS DATE) END AS birth_date
    FROM student_intake
), invalid AS (
    SELECT batch_no FROM typed
    WHERE student_no IS NULL OR course_no IS NULL OR student_name IS NULL
       OR length(student_name) > 255 OR length(email) > 65
       OR (birth_text IS NOT NULL AND birth_date IS NULL)
), stored AS (
    SELECT student_no, false AS is_new FROM students
    UNION ALL
    SELECT student_no, true FROM typed ANTI JOIN invalid USING (batch_no)
)
SELECT student_no, count(*) AS copies, count(*) FILTER (is_new) AS appended
FROM stored
GROUP BY student_no
HAVING copies > 1
