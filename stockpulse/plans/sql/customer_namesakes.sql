-- customer_namesakes: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT customer_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_ids FROM dim_customer WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
