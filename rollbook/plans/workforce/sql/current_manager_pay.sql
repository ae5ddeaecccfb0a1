SELECT dept_no, emp_no, concat_ws(' ', first_name, last_name) AS full_name, salary
FROM dept_manager term JOIN employees USING (emp_no) JOIN salaries pay USING (emp_no)
WHERE term.from_date <= DATE '2020-06-30' AND term.to_date >= DATE '2020-06-30'
  AND pay.from_date <= DATE '2020-06-30' AND pay.to_date >= DATE '2020-06-30'
