-- month_end_inventory: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
ends AS (SELECT year(snapshot_date) AS y, month(snapshot_date) AS m, max(snapshot_date) AS d FROM snap GROUP BY 1, 2)
SELECT CAST(e.y AS INTEGER) AS year, CAST(e.m AS INTEGER) AS month, e.d AS month_end_date, p.category,
       CAST(sum(s.quantity_on_hand) AS BIGINT) AS total_inventory,
       CAST(count(*) FILTER (WHERE s.quantity_on_hand < 0) AS BIGINT) AS negative_products
FROM ends e JOIN snap s ON s.snapshot_date = e.d JOIN dim_product p ON p.product_id = s.product_id
GROUP BY e.y, e.m, e.d, p.category
