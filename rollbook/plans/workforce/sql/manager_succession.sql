SELECT dept_no, row_number() OVER line AS term_no, emp_no, from_date, to_date,
       lag(emp_no) OVER line AS previous_emp_no,
       (from_date - nullif(lag(to_date) OVER line, DATE '9999-01-01'))::INT AS handover_days,
       EXISTS (
           SELECT 1 FROM dept_emp post
           WHERE post.emp_no = term.emp_no AND post.dept_no = term.dept_no
             AND post.from_date <= post.to_date AND post.from_date < term.from_date
       ) AS from_inside
FROM (SELECT DISTINCT * FROM dept_manager WHERE from_date <= to_date) term
WINDOW line AS (PARTITION BY dept_no ORDER BY from_date, emp_no, to_date)
