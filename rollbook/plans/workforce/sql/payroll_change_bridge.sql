WITH year_ends AS (
    SELECT y::INT AS y, make_date(y, 12, 31) AS day FROM range(1900, 2020) AS years(y)
), pay AS (
    SELECT emp_no, y, max(salary)::BIGINT AS salary
    FROM salaries JOIN year_ends ON day BETWEEN from_date AND to_date
    WHERE salary IS NOT NULL
    GROUP BY ALL
), members AS (
    SELECT DISTINCT emp_no, dept_no, y, salary
    FROM dept_emp JOIN year_ends ON day BETWEEN from_date AND to_date JOIN pay USING (emp_no, y)
), earlier AS (
    SELECT emp_no, dept_no, y + 1 AS y, salary FROM members WHERE y < 2019
), moves AS (
    SELECT emp_no, dept_no, y, earlier.salary AS old_pay, members.salary AS new_pay
    FROM earlier FULL JOIN members USING (emp_no, dept_no, y)
), marked AS (
    SELECT *, count(old_pay) OVER person > 0 AS was_member, count(new_pay) OVER person > 0 AS is_member
    FROM moves
    WINDOW person AS (PARTITION BY emp_no, y)
)
SELECT dept_no, y AS report_year,
       coalesce(sum(old_pay), 0)::BIGINT AS opening,
       coalesce(sum(new_pay) FILTER (NOT was_member), 0)::BIGINT AS joiners,
       coalesce(sum(new_pay) FILTER (was_member AND old_pay IS NULL), 0)::BIGINT AS transfers_in,
       coalesce(sum(new_pay - old_pay), 0)::BIGINT AS raises,
       coalesce(sum(old_pay) FILTER (is_member AND new_pay IS NULL), 0)::BIGINT AS transfers_out,
       coalesce(sum(old_pay) FILTER (NOT is_member), 0)::BIGINT AS leavers,
       coalesce(sum(new_pay), 0)::BIGINT AS closing
FROM marked
GROUP BY dept_no, y
