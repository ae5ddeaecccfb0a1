SELECT term.emp_no AS manager_no, dept_no, from_date, to_date, holder.*
FROM dept_manager term JOIN employees holder ON holder.emp_no = term.emp_no
