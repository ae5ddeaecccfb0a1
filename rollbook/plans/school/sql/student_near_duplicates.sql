WITH names AS (
    SELECT DISTINCT student_no, birth_date,
           regexp_replace(trim(lower(student_name), ' '), ' +', ' ', 'g') AS name
    FROM students
), same_day AS (
    SELECT a.student_no AS student_no_a, b.student_no AS student_no_b,
           a.name AS one, b.name AS other, greatest(length(a.name), length(b.name)) AS size
    FROM names a JOIN names b ON a.birth_date = b.birth_date AND a.student_no < b.student_no
    WHERE a.name <> '' AND b.name <> '' AND abs(length(a.name) - length(b.name)) <= 1
)
-- Within one edit: a common start and a common end cover all but one code point of the longer name.
SELECT student_no_a, student_no_b, min((one <> other)::INT) AS distance
FROM same_day
WHERE list_bool_or([
    left(one, head) = left(other, head)
    AND right(one, size - 1 - head) = right(other, size - 1 - head)
    FOR head IN range(size)
])
GROUP BY ALL
