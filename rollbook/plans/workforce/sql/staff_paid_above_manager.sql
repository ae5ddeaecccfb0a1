WITH pay AS (
    SELECT emp_no, max(salary) AS salary
    FROM salaries
    WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30' AND salary IS NOT NULL
    GROUP BY emp_no
), managers AS (
    SELECT dept_no, emp_no AS manager_no, salary AS manager_salary
    FROM dept_manager JOIN pay USING (emp_no)
    WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30'
    QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY salary DESC, emp_no) = 1
)
SELECT DISTINCT dept_no, emp_no, salary, manager_no, manager_salary
FROM dept_emp JOIN pay USING (emp_no) JOIN managers USING (dept_no)
WHERE from_date <= DATE '2020-06-30' AND to_date >= DATE '2020-06-30' AND salary > manager_salary
