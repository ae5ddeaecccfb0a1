WITH usable AS (
    SELECT * FROM salaries WHERE salary IS NOT NULL AND from_date <= to_date
), stretches AS (
    SELECT emp_no, first_day, lead(first_day) OVER (PARTITION BY emp_no ORDER BY first_day) - 1 AS final_day
    FROM (SELECT emp_no, from_date AS first_day FROM usable UNION SELECT emp_no, to_date + 1 FROM usable)
), paid AS (
    SELECT emp_no, first_day, final_day, salary
    FROM stretches JOIN usable USING (emp_no)
    WHERE first_day BETWEEN from_date AND to_date
    QUALIFY row_number() OVER (PARTITION BY emp_no, first_day ORDER BY from_date DESC, salary DESC) = 1
), marked AS (
    SELECT *, (lag(salary) OVER career = salary AND lag(final_day) OVER career + 1 = first_day) AS goes_on
    FROM paid
    WINDOW career AS (PARTITION BY emp_no ORDER BY first_day)
), runs AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY emp_no ORDER BY first_day) AS run
    FROM marked
)
SELECT emp_no, salary, min(first_day) AS from_date, max(final_day) AS to_date
FROM runs
GROUP BY emp_no, salary, run
