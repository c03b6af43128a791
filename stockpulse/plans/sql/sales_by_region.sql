-- sales_by_region: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT region, CAST(sum(sales) AS DECIMAL(22, 2)) AS total_sales FROM sales_once GROUP BY region ORDER BY total_sales DESC NULLS FIRST, region
