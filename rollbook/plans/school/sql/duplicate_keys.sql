SELECT student_no, count(*) AS dublicate FROM students GROUP BY ALL HAVING dublicate > 1
