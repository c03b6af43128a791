-- primary_key_audit: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
w_fact_sales AS (SELECT * FROM sales_keyed),
w_fact_receipt AS (SELECT * FROM receipts_keyed),
w_dim_date AS (SELECT * FROM calendar_full),
w_snapshot AS (SELECT * FROM snap)
SELECT 'dim_supplier' AS table_name, 'supplier_id' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1) q
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) q
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) q
UNION ALL
SELECT 'fact_purchase' AS table_name, 'purchase_order_id' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT purchase_order_id FROM fact_purchase WHERE purchase_order_id IS NOT NULL GROUP BY purchase_order_id HAVING count(*) > 1) q
UNION ALL
SELECT 'fact_receipt' AS table_name, 'receipt_id' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT receipt_id FROM w_fact_receipt WHERE receipt_id IS NOT NULL GROUP BY receipt_id HAVING count(*) > 1) q
UNION ALL
SELECT 'fact_sales' AS table_name, 'row_id' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT row_id FROM w_fact_sales WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1) q
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT date_key FROM w_dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1) q
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT full_date FROM w_dim_date WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1) q
UNION ALL
SELECT 'fact_inventory_snapshot' AS table_name, 'snapshot_date,product_id' AS key_columns, CAST(count(*) AS BIGINT) AS violations FROM (SELECT snapshot_date, product_id FROM w_snapshot WHERE snapshot_date IS NOT NULL AND product_id IS NOT NULL GROUP BY snapshot_date, product_id HAVING count(*) > 1) q
