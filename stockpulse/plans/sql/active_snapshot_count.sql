-- active_snapshot_count: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT CAST(count(*) AS BIGINT) AS active_rows FROM snap WHERE (cumulative_received_qty <> 0 OR cumulative_sold_qty <> 0 OR quantity_on_hand <> 0)
