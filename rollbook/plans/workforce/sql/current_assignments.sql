SELECT * FROM dept_emp WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30'
