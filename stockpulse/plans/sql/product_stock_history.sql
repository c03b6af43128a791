-- product_stock_history: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT * FROM snap WHERE product_id = 'OFF-PA-10000000' ORDER BY snapshot_date LIMIT 50
