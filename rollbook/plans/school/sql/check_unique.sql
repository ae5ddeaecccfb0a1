WITH phones AS (
    SELECT phone_no, true AS is_stored FROM teachers
    UNION ALL
    SELECT phone_no, false FROM teacher_intake
)
SELECT phone_no, count(*) AS row_count, count(*) FILTER (is_stored) AS stored_count
FROM phones
WHERE phone_no IS NOT NULL
GROUP BY phone_no
HAVING row_count > 1
