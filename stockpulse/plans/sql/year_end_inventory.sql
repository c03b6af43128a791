-- year_end_inventory: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
ends AS (SELECT year(snapshot_date) AS y, max(snapshot_date) AS d FROM snap GROUP BY 1)
SELECT CAST(e.y AS INTEGER) AS year, p.category, CAST(sum(s.quantity_on_hand) AS BIGINT) AS total_inventory
FROM ends e JOIN snap s ON s.snapshot_date = e.d JOIN dim_product p ON p.product_id = s.product_id
GROUP BY e.y, p.category
