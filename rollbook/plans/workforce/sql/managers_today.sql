WITH clock AS (SELECT epoch_ms(epoch_ms(now()))::DATE AS today)
SELECT * FROM dept_manager WHERE (SELECT today FROM clock) BETWEEN from_date AND to_date
