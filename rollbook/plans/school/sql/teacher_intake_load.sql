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
