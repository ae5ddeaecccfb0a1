WITH posts AS (
    SELECT * FROM dept_emp WHERE from_date <= to_date
), openings AS (
    SELECT DISTINCT emp_no, from_date
    FROM posts post
    WHERE NOT EXISTS (
        SELECT 1 FROM posts other
        WHERE other.emp_no = post.emp_no
          AND post.from_date - 1 BETWEEN other.from_date AND other.to_date
    )
), numbered AS (
    SELECT *, (
        SELECT count(*) FROM openings
        WHERE openings.emp_no = posts.emp_no AND openings.from_date <= posts.from_date
    ) AS spell_no
    FROM posts
)
SELECT emp_no, spell_no, min(from_date) AS from_date, max(to_date) AS to_date,
       count(DISTINCT dept_no) AS departments
FROM numbered
GROUP BY emp_no, spell_no
