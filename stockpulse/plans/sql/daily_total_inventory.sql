-- daily_total_inventory: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT snapshot_date, CAST(sum(quantity_on_hand) AS BIGINT) AS total_inventory_units FROM snap GROUP BY snapshot_date
