WITH RECURSIVE addresses AS (
    SELECT DISTINCT student_no,
           translate(trim(email, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM students
), links AS (
    SELECT DISTINCT a.student_no, b.student_no AS neighbour
    FROM addresses a JOIN addresses b USING (address)
    WHERE address NOT IN ('', 'office@campus.example')
), reach AS (
    SELECT DISTINCT student_no, student_no AS reached FROM students
    UNION
    SELECT reach.student_no, neighbour FROM reach JOIN links ON links.student_no = reach.reached
)
SELECT student_no, min(reached) AS cluster_no, count(*) AS cluster_size
FROM reach
GROUP BY student_no
