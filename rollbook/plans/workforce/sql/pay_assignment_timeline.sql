SELECT emp_no, dept_no, salary,
       greatest(post.from_date, pay.from_date) AS from_date,
       least(post.to_date, pay.to_date) AS to_date
FROM (SELECT DISTINCT * FROM dept_emp WHERE from_date <= to_date) post
JOIN (SELECT DISTINCT * FROM salaries WHERE from_date <= to_date) pay USING (emp_no)
WHERE post.from_date <= pay.to_date AND pay.from_date <= post.to_date
