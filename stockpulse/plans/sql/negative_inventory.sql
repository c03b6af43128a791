-- negative_inventory: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT * FROM snap WHERE quantity_on_hand < 0 ORDER BY snapshot_date, product_id
