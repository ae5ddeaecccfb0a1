WITH terms AS (
    SELECT * FROM dept_manager WHERE from_date <= to_date
)
SELECT term.dept_no, max(earlier.to_date) + 1 AS vacant_from, term.from_date - 1 AS vacant_to,
       (term.from_date - max(earlier.to_date) - 1)::INT AS days
FROM terms term
JOIN terms earlier ON earlier.dept_no = term.dept_no AND earlier.from_date < term.from_date
GROUP BY term.dept_no, term.from_date
HAVING days > 0
