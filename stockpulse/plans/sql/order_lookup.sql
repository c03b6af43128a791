-- order_lookup: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT * FROM fact_sales WHERE order_id = 'US-2015-0000000'
