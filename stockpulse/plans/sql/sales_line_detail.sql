-- sales_line_detail: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT s.order_id, p.product_name, p.category, s.quantity, s.sales
FROM fact_sales s JOIN dim_product p ON p.product_id = s.product_id
ORDER BY s.sales DESC NULLS FIRST, s.order_id
