-- active_snapshot_rows: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT * FROM snap WHERE (cumulative_received_qty <> 0 OR cumulative_sold_qty <> 0 OR quantity_on_hand <> 0) ORDER BY snapshot_date, product_id LIMIT 50
