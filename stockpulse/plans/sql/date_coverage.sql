-- date_coverage: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT 'dim_date' AS source, min(full_date) AS min_date, max(full_date) AS max_date FROM calendar_full
UNION ALL SELECT 'fact_inventory_snapshot', min(snapshot_date), max(snapshot_date) FROM snap
UNION ALL SELECT 'order_date', min(order_date), max(order_date) FROM fact_sales
UNION ALL SELECT 'actual_ship_date', min(actual_ship_date), max(actual_ship_date) FROM fact_sales
UNION ALL SELECT 'receipt_date', min(receipt_date), max(receipt_date) FROM fact_receipt
