-- inventory_turnover: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT product_id, CAST(CAST(CASE WHEN (sum(quantity_on_hand)) IS NULL OR (sum(quantity_on_hand)) = 0 OR (count(*) * sum(cumulative_sold_qty)) IS NULL THEN NULL ELSE sign((count(*) * sum(cumulative_sold_qty))::HUGEINT) * sign((sum(quantity_on_hand))::HUGEINT) * ((200 * abs((count(*) * sum(cumulative_sold_qty))::HUGEINT) + abs((sum(quantity_on_hand))::HUGEINT)) // (2 * abs((sum(quantity_on_hand))::HUGEINT))) END AS DECIMAL(38, 0)) / 100 AS DECIMAL(20, 2)) AS turnover_ratio
FROM snap GROUP BY product_id
ORDER BY turnover_ratio DESC NULLS FIRST, product_id
