WITH shared AS (
    SELECT dept_no, salary,
           greatest(post.from_date, pay.from_date) AS first_day,
           least(post.to_date, pay.to_date, DATE '2020-06-30') AS final_day
    FROM dept_emp post JOIN salaries pay USING (emp_no)
    WHERE post.from_date <= post.to_date AND pay.from_date <= pay.to_date AND salary IS NOT NULL
), by_month AS (
    SELECT *, last_day(unnest(generate_series(
               date_trunc('month', first_day), final_day, INTERVAL 1 MONTH))) AS month_end
    FROM shared
)
SELECT month_end, dept_no, count(*) AS pairs, sum(salary)::BIGINT AS annual_payroll,
       round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM by_month
WHERE month_end <= final_day
GROUP BY ALL
