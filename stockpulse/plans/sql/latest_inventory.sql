-- latest_inventory: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT * FROM snap WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap) ORDER BY quantity_on_hand, product_id
