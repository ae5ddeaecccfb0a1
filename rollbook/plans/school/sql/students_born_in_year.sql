SELECT * FROM students WHERE birth_date BETWEEN DATE '2002-01-01' AND DATE '2002-12-31'
