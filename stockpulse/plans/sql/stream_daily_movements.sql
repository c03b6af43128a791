-- stream_daily_movements: units in and out per trimmed product and movement day, NULL as 0.
SELECT d AS movement_date, pid AS product_id, CAST(sum(qin) AS BIGINT) AS qty_in, CAST(sum(qout) AS BIGINT) AS qty_out
FROM moves GROUP BY d, pid
