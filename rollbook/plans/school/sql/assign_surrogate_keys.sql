WITH in_use AS (
    SELECT teacher_no FROM teachers UNION ALL SELECT teacher_no FROM teacher_intake
)
SELECT row_id,
       coalesce(
           teacher_no,
           (SELECT coalesce(max(teacher_no), 0) FROM in_use)
           + count(*) FILTER (teacher_no IS NULL) OVER (ORDER BY row_id)
       ) AS teacher_no,
       teacher_name, phone_no, teacher_intake.teacher_no IS NULL AS generated
FROM teacher_intake
