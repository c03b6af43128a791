-- raw_date_text_range: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT min(order_date) AS min_text, max(order_date) AS max_text FROM raw_fact_sales
