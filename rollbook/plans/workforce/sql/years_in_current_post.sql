SELECT emp_no, dept_no,
       round(10000::BIGINT * (DATE '2020-06-30' - from_date) / 365) / 10000 AS years
FROM dept_emp
WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30'
