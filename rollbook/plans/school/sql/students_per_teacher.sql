SELECT teacher_no, teacher_name, count(*) AS count
FROM students JOIN teachers USING (teacher_no)
GROUP BY ALL
