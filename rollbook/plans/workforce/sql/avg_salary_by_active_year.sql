WITH active AS (
    SELECT emp_no, salary,
           unnest(generate_series(year(from_date), least(year(to_date), 2004)))::INT AS report_year
    FROM salaries
    WHERE from_date <= to_date AND salary IS NOT NULL
)
SELECT report_year, count(*) AS pay_records, count(DISTINCT emp_no) AS people,
       round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM active
GROUP BY report_year
