-- calendar_product_grid: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT full_date, date_key, pid AS product_id FROM grid
