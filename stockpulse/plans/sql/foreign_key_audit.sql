-- foreign_key_audit: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
w_fact_sales AS (SELECT * FROM sales_keyed),
w_fact_receipt AS (SELECT * FROM receipts_keyed),
w_dim_date AS (SELECT * FROM calendar_full),
w_snapshot AS (SELECT * FROM snap)
SELECT 'fact_purchase.supplier_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM fact_purchase x WHERE x.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier y WHERE y.supplier_id = x.supplier_id)
UNION ALL
SELECT 'fact_purchase.product_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM fact_purchase x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'fact_receipt.purchase_order_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_fact_receipt x WHERE x.purchase_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_purchase y WHERE y.purchase_order_id = x.purchase_order_id)
UNION ALL
SELECT 'fact_receipt.product_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_fact_receipt x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'fact_receipt.receipt_date_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_fact_receipt x WHERE x.receipt_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM w_dim_date y WHERE y.date_key = x.receipt_date_key)
UNION ALL
SELECT 'fact_sales.customer_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_fact_sales x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'fact_sales.product_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_fact_sales x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'fact_sales.order_date_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_fact_sales x WHERE x.order_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM w_dim_date y WHERE y.date_key = x.order_date_key)
UNION ALL
SELECT 'fact_sales.ship_date_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_fact_sales x WHERE x.ship_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM w_dim_date y WHERE y.date_key = x.ship_date_key)
UNION ALL
SELECT 'fact_inventory_snapshot.date_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_snapshot x WHERE x.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM w_dim_date y WHERE y.date_key = x.date_key)
UNION ALL
SELECT 'fact_inventory_snapshot.product_id' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM w_snapshot x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.product_id = x.product_id)
