SELECT * FROM salaries WHERE year(from_date) = 2020
