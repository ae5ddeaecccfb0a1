WITH by_year AS (
    SELECT *, unnest(generate_series(year(from_date), 2019))::INT AS report_year FROM dept_emp
), staff AS (
    SELECT DISTINCT report_year, dept_no, emp_no
    FROM by_year
    WHERE make_date(report_year, 12, 31) <= to_date
), winners AS (
    SELECT report_year, dept_no, count(*) AS headcount
    FROM staff
    GROUP BY report_year, dept_no
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY report_year)
)
SELECT report_year, dept_no, headcount, round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM winners
JOIN staff USING (report_year, dept_no)
LEFT JOIN salaries pay
    ON pay.emp_no = staff.emp_no AND make_date(report_year, 12, 31) BETWEEN from_date AND to_date
GROUP BY ALL
