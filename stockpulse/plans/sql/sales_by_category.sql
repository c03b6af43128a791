-- sales_by_category: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT category, CAST(sum(sales) AS DECIMAL(22, 2)) AS total_sales FROM sales_once GROUP BY category ORDER BY total_sales DESC NULLS FIRST, category
