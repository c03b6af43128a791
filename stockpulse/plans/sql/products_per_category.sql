-- products_per_category: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT category, CAST(count(product_id) AS BIGINT) AS total_products FROM dim_product GROUP BY category ORDER BY total_products DESC, category
