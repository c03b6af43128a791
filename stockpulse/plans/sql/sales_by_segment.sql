-- sales_by_segment: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT c.segment, CAST(sum(s.sales) AS DECIMAL(22, 2)) AS total_sales
FROM sales_once s JOIN dim_customer c ON c.customer_id = s.customer_id
GROUP BY c.segment ORDER BY total_sales DESC NULLS FIRST, c.segment
