-- daily_sales: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT order_date AS movement_date, regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS product_id,
       CAST(sum(actual_qty_sold) AS BIGINT) AS qty_out
FROM sales_once GROUP BY 1, 2
