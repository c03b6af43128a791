-- duplicate_keys: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
w_fact_sales AS (SELECT * FROM sales_keyed),
w_fact_receipt AS (SELECT * FROM receipts_keyed),
w_dim_date AS (SELECT * FROM calendar_full),
w_snapshot AS (SELECT * FROM snap)
SELECT 'fact_sales(order_id,product_id)' AS check_name, CAST(order_id AS VARCHAR) AS key1, CAST(product_id AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS n FROM w_fact_sales GROUP BY order_id, product_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_purchase(purchase_order_id,product_id)' AS check_name, CAST(purchase_order_id AS VARCHAR) AS key1, CAST(product_id AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS n FROM fact_purchase GROUP BY purchase_order_id, product_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_receipt(receipt_id,product_id)' AS check_name, CAST(receipt_id AS VARCHAR) AS key1, CAST(product_id AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS n FROM w_fact_receipt GROUP BY receipt_id, product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product(product_id,supplier_id)' AS check_name, CAST(product_id AS VARCHAR) AS key1, CAST(supplier_id AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS n FROM dim_product GROUP BY product_id, supplier_id HAVING count(*) > 1
