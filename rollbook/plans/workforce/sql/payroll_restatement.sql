WITH merged AS (
    WITH winners AS (
        SELECT emp_no, from_date, salary
        FROM salary_changes
        WHERE salary IS NOT NULL AND from_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY emp_no, from_date ORDER BY recorded_at DESC, change_no DESC
        ) = 1
    ), inserted AS (
        SELECT * FROM winners ANTI JOIN salaries USING (emp_no, from_date)
    ), starts AS (
        SELECT emp_no, from_date FROM salaries UNION SELECT emp_no, from_date FROM inserted
    )
    SELECT pay.emp_no, coalesce(winners.salary, pay.salary) AS salary, pay.from_date,
           coalesce((
               SELECT min(inserted.from_date) FROM inserted
               WHERE inserted.emp_no = pay.emp_no
                 AND pay.from_date < inserted.from_date AND inserted.from_date < pay.to_date
           ), pay.to_date) AS to_date,
           CASE WHEN winners.salary IS NULL THEN 'stored' ELSE 'corrected' END AS origin
    FROM salaries pay
    LEFT JOIN winners ON winners.emp_no = pay.emp_no AND winners.from_date = pay.from_date
    UNION ALL
    SELECT emp_no, salary, from_date,
           least(DATE '9999-01-01', (
               SELECT min(starts.from_date) FROM starts
               WHERE starts.emp_no = inserted.emp_no AND starts.from_date > inserted.from_date
           ), (
               SELECT min(pay.to_date) FROM salaries pay
               WHERE pay.emp_no = inserted.emp_no
                 AND pay.from_date < inserted.from_date AND inserted.from_date < pay.to_date
           )),
           'inserted'
    FROM inserted
), histories AS (
    SELECT false AS is_new, emp_no, salary, from_date, to_date FROM salaries
    UNION ALL
    SELECT true, emp_no, salary, from_date, to_date FROM merged
), shared AS (
    SELECT is_new, dept_no, salary,
           greatest(post.from_date, pay.from_date) AS first_day,
           least(post.to_date, pay.to_date, DATE '2020-06-30') AS final_day
    FROM dept_emp post JOIN histories pay USING (emp_no)
    WHERE post.from_date <= post.to_date AND pay.from_date <= pay.to_date AND salary IS NOT NULL
), by_month AS (
    SELECT *, last_day(unnest(generate_series(
               date_trunc('month', first_day), final_day, INTERVAL 1 MONTH))) AS month_end
    FROM shared
)
SELECT month_end, dept_no,
       count(*) FILTER (NOT is_new) AS old_pairs,
       count(*) FILTER (is_new) AS new_pairs,
       coalesce(sum(salary) FILTER (NOT is_new), 0)::BIGINT AS old_payroll,
       coalesce(sum(salary) FILTER (is_new), 0)::BIGINT AS new_payroll
FROM by_month
WHERE month_end <= final_day
GROUP BY month_end, dept_no
HAVING old_pairs <> new_pairs OR old_payroll <> new_payroll
