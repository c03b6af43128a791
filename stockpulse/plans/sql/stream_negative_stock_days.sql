-- stream_negative_stock_days: movement days whose running balance is below zero.
,
per_day AS (SELECT pid, d, sum(qin) - sum(qout) AS net FROM moves WHERE d IS NOT NULL GROUP BY pid, d),
running AS (
    SELECT pid, d, sum(net) OVER (PARTITION BY pid ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM per_day
)
SELECT pid AS product_id, d AS movement_date, CAST(balance AS BIGINT) AS balance FROM running WHERE balance < 0
