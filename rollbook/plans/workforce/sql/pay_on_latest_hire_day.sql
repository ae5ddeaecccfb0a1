SELECT * FROM salaries
WHERE (SELECT max(hire_date) FROM employees WHERE hire_date <= DATE '2020-06-30')
      BETWEEN from_date AND to_date
