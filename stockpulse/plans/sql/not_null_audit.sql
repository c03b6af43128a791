-- not_null_audit: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
w_fact_sales AS (SELECT * FROM sales_keyed),
w_fact_receipt AS (SELECT * FROM receipts_keyed),
w_dim_date AS (SELECT * FROM calendar_full),
w_snapshot AS (SELECT * FROM snap)
SELECT 'dim_supplier' AS table_name, 'supplier_id' AS column_name, CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS violations FROM dim_supplier
UNION ALL
SELECT 'dim_supplier' AS table_name, 'supplier_name' AS column_name, CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS violations FROM dim_supplier
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_name' AS column_name, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'fact_purchase' AS table_name, 'purchase_order_id' AS column_name, CAST(count(*) FILTER (WHERE purchase_order_id IS NULL) AS BIGINT) AS violations FROM fact_purchase
UNION ALL
SELECT 'fact_purchase' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM fact_purchase
UNION ALL
SELECT 'fact_purchase' AS table_name, 'supplier_id' AS column_name, CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS violations FROM fact_purchase
UNION ALL
SELECT 'fact_receipt' AS table_name, 'receipt_id' AS column_name, CAST(count(*) FILTER (WHERE receipt_id IS NULL) AS BIGINT) AS violations FROM w_fact_receipt
UNION ALL
SELECT 'fact_receipt' AS table_name, 'purchase_order_id' AS column_name, CAST(count(*) FILTER (WHERE purchase_order_id IS NULL) AS BIGINT) AS violations FROM w_fact_receipt
UNION ALL
SELECT 'fact_receipt' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM w_fact_receipt
UNION ALL
SELECT 'fact_sales' AS table_name, 'row_id' AS column_name, CAST(count(*) FILTER (WHERE row_id IS NULL) AS BIGINT) AS violations FROM w_fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM w_fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM w_fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM w_fact_sales
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS column_name, CAST(count(*) FILTER (WHERE full_date IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'year_num' AS column_name, CAST(count(*) FILTER (WHERE year_num IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter_num' AS column_name, CAST(count(*) FILTER (WHERE quarter_num IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month_num' AS column_name, CAST(count(*) FILTER (WHERE month_num IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month_name' AS column_name, CAST(count(*) FILTER (WHERE month_name IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day_num' AS column_name, CAST(count(*) FILTER (WHERE day_num IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day_name' AS column_name, CAST(count(*) FILTER (WHERE day_name IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'week_of_year' AS column_name, CAST(count(*) FILTER (WHERE week_of_year IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'is_weekend' AS column_name, CAST(count(*) FILTER (WHERE is_weekend IS NULL) AS BIGINT) AS violations FROM w_dim_date
UNION ALL
SELECT 'fact_inventory_snapshot' AS table_name, 'snapshot_date' AS column_name, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS BIGINT) AS violations FROM w_snapshot
UNION ALL
SELECT 'fact_inventory_snapshot' AS table_name, 'date_key' AS column_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM w_snapshot
UNION ALL
SELECT 'fact_inventory_snapshot' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM w_snapshot
UNION ALL
SELECT 'fact_inventory_snapshot' AS table_name, 'cumulative_received_qty' AS column_name, CAST(count(*) FILTER (WHERE cumulative_received_qty IS NULL) AS BIGINT) AS violations FROM w_snapshot
UNION ALL
SELECT 'fact_inventory_snapshot' AS table_name, 'cumulative_sold_qty' AS column_name, CAST(count(*) FILTER (WHERE cumulative_sold_qty IS NULL) AS BIGINT) AS violations FROM w_snapshot
UNION ALL
SELECT 'fact_inventory_snapshot' AS table_name, 'quantity_on_hand' AS column_name, CAST(count(*) FILTER (WHERE quantity_on_hand IS NULL) AS BIGINT) AS violations FROM w_snapshot
