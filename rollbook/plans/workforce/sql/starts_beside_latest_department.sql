SELECT emp_no, from_date, max(dept_no) AS dept_no,
       arg_max(max(dept_no), from_date) OVER (PARTITION BY emp_no) AS latest_dept
FROM dept_emp
WHERE from_date IS NOT NULL
GROUP BY emp_no, from_date
