-- orphan_keys: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
w_fact_sales AS (SELECT * FROM sales_keyed),
w_fact_receipt AS (SELECT * FROM receipts_keyed),
w_dim_date AS (SELECT * FROM calendar_full),
w_snapshot AS (SELECT * FROM snap)
SELECT DISTINCT 'fact_sales.customer_id' AS check_name, CAST(x.customer_id AS VARCHAR) AS orphan_key FROM w_fact_sales x LEFT JOIN dim_customer y ON y.customer_id = x.customer_id WHERE y.customer_id IS NULL
UNION ALL
SELECT DISTINCT 'fact_sales.product_id' AS check_name, CAST(x.product_id AS VARCHAR) AS orphan_key FROM w_fact_sales x LEFT JOIN dim_product y ON y.product_id = x.product_id WHERE y.product_id IS NULL
UNION ALL
SELECT DISTINCT 'fact_purchase.supplier_id' AS check_name, CAST(x.supplier_id AS VARCHAR) AS orphan_key FROM fact_purchase x LEFT JOIN dim_supplier y ON y.supplier_id = x.supplier_id WHERE y.supplier_id IS NULL
UNION ALL
SELECT DISTINCT 'fact_purchase.product_id' AS check_name, CAST(x.product_id AS VARCHAR) AS orphan_key FROM fact_purchase x LEFT JOIN dim_product y ON y.product_id = x.product_id WHERE y.product_id IS NULL
UNION ALL
SELECT DISTINCT 'fact_receipt.purchase_order_id' AS check_name, CAST(x.purchase_order_id AS VARCHAR) AS orphan_key FROM w_fact_receipt x LEFT JOIN fact_purchase y ON y.purchase_order_id = x.purchase_order_id WHERE y.purchase_order_id IS NULL
UNION ALL
SELECT DISTINCT 'fact_receipt.product_id' AS check_name, CAST(x.product_id AS VARCHAR) AS orphan_key FROM w_fact_receipt x LEFT JOIN dim_product y ON y.product_id = x.product_id WHERE y.product_id IS NULL
UNION ALL
SELECT DISTINCT 'fact_inventory_snapshot.date_key' AS check_name, CAST(x.date_key AS VARCHAR) AS orphan_key FROM w_snapshot x LEFT JOIN w_dim_date y ON y.date_key = x.date_key WHERE y.date_key IS NULL
UNION ALL
SELECT DISTINCT 'fact_inventory_snapshot.product_id' AS check_name, CAST(x.product_id AS VARCHAR) AS orphan_key FROM w_snapshot x LEFT JOIN dim_product y ON y.product_id = x.product_id WHERE y.product_id IS NULL
UNION ALL
SELECT DISTINCT 'dim_product.supplier_id' AS check_name, CAST(x.supplier_id AS VARCHAR) AS orphan_key FROM dim_product x LEFT JOIN dim_supplier y ON y.supplier_id = x.supplier_id WHERE y.supplier_id IS NULL
