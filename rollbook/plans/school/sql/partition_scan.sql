SELECT * FROM students WHERE birth_date >= DATE '2002-01-01' AND birth_date < DATE '2003-01-01'
