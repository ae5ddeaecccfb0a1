WITH streamed AS (
    SELECT student_no, count(*) AS streamed_rows,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM student_intake
    WHERE student_no IS NOT NULL
    GROUP BY student_no
), in_table AS (
    SELECT student_no, count(*) AS found FROM students GROUP BY student_no
)
SELECT student_no, coalesce(found, 0) AS stored_rows, streamed_rows, first_sent_at, last_sent_at
FROM streamed LEFT JOIN in_table USING (student_no)
WHERE stored_rows + streamed_rows > 1
