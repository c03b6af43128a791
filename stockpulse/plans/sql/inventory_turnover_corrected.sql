-- inventory_turnover_corrected: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
last_day AS (SELECT product_id, cumulative_sold_qty AS sold FROM snap WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap))
SELECT s.product_id, CAST(CAST(CASE WHEN (sum(s.quantity_on_hand)) IS NULL OR (sum(s.quantity_on_hand)) = 0 OR (count(*) * max(l.sold)) IS NULL THEN NULL ELSE sign((count(*) * max(l.sold))::HUGEINT) * sign((sum(s.quantity_on_hand))::HUGEINT) * ((200 * abs((count(*) * max(l.sold))::HUGEINT) + abs((sum(s.quantity_on_hand))::HUGEINT)) // (2 * abs((sum(s.quantity_on_hand))::HUGEINT))) END AS DECIMAL(38, 0)) / 100 AS DECIMAL(20, 2)) AS turnover_ratio
FROM snap s JOIN last_day l ON l.product_id = s.product_id
GROUP BY s.product_id
