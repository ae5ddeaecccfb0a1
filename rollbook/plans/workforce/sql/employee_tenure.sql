WITH served AS (
    SELECT emp_no,
           (DATE '2020-06-30' - hire_date)::INT AS service_days,
           round(100::BIGINT * (DATE '2020-06-30' - hire_date) / 365) / 100 AS service_years,
           (2020 - year(hire_date) - (month(hire_date) > 6)::INT)::INT AS completed_years
    FROM employees
    WHERE hire_date <= DATE '2020-06-30'
)
SELECT emp_no, concat_ws(' ', first_name, last_name) AS full_name,
       year(hire_date)::INT AS hire_year, service_days, service_years, completed_years
FROM employees LEFT JOIN served USING (emp_no)
