-- sales_by_year_category: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT c.year_num, p.category, CAST(sum(s.sales) AS DECIMAL(22, 2)) AS total_sales
FROM sales_once s JOIN calendar_full c ON c.full_date = s.order_date JOIN dim_product p ON p.product_id = s.product_id
GROUP BY c.year_num, p.category ORDER BY c.year_num, total_sales DESC NULLS FIRST, p.category
