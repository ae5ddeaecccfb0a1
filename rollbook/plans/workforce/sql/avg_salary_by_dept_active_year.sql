WITH shared AS (
    SELECT dept_no, salary,
           greatest(post.from_date, pay.from_date) AS first_day,
           least(post.to_date, pay.to_date, DATE '2020-06-30') AS last_day
    FROM dept_emp post JOIN salaries pay USING (emp_no)
    WHERE post.from_date <= post.to_date AND pay.from_date <= pay.to_date AND salary IS NOT NULL
), by_year AS (
    SELECT *, unnest(generate_series(year(first_day), year(last_day)))::INT AS report_year
    FROM shared
    WHERE first_day <= last_day
), weighted AS (
    SELECT *, least(last_day, make_date(report_year, 12, 31))
              - greatest(first_day, make_date(report_year, 1, 1)) + 1 AS days
    FROM by_year
)
SELECT dept_no, report_year, count(*) AS pairs,
       round(100 * sum(salary) / count(salary)) / 100 AS avg_salary,
       round(100 * sum(salary * days) / sum(days)) / 100 AS weighted_salary
FROM weighted
GROUP BY ALL
