-- sales_by_customer: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT customer_name, CAST(sum(sales) AS DECIMAL(22, 2)) AS total_sales FROM sales_once GROUP BY customer_name ORDER BY total_sales DESC NULLS FIRST, customer_name
