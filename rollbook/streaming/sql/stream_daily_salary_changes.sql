SELECT recorded_at::DATE AS recorded_day, count(*) AS notices,
       count(*) FILTER (from_date < recorded_at::DATE) AS back_dated,
       round(100 * sum(salary) / count(salary)) / 100 AS avg_salary
FROM (SELECT DISTINCT * FROM salary_changes)
GROUP BY ALL
