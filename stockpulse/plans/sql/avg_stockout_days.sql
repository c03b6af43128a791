-- avg_stockout_days: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
per AS (
    SELECT p.product_id, count(f.snapshot_date) FILTER (WHERE f.is_out) AS n
    FROM dim_product p LEFT JOIN stockout_flags f ON f.product_id = p.product_id
    GROUP BY p.product_id
)
SELECT CAST(CAST(CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (sum(n)) IS NULL THEN NULL ELSE sign((sum(n))::HUGEINT) * sign((count(*))::HUGEINT) * ((200 * abs((sum(n))::HUGEINT) + abs((count(*))::HUGEINT)) // (2 * abs((count(*))::HUGEINT))) END AS DECIMAL(38, 0)) / 100 AS DECIMAL(20, 2)) AS avg_stockout_days FROM per
