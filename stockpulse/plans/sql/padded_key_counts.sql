-- padded_key_counts: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT 'raw_fact_sales' AS table_name, 'customer_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_fact_sales WHERE customer_id <> regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS k FROM raw_fact_sales WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2) q) AS colliding_ids
UNION ALL
SELECT 'raw_fact_sales' AS table_name, 'product_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_fact_sales WHERE product_id <> regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS k FROM raw_fact_sales WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_id) >= 2) q) AS colliding_ids
UNION ALL
SELECT 'raw_fact_receipt' AS table_name, 'purchase_order_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_fact_receipt WHERE purchase_order_id <> regexp_replace(purchase_order_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(purchase_order_id, '^\s+|\s+$', '', 'g') AS k FROM raw_fact_receipt WHERE purchase_order_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT purchase_order_id) >= 2) q) AS colliding_ids
UNION ALL
SELECT 'raw_fact_receipt' AS table_name, 'product_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_fact_receipt WHERE product_id <> regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS k FROM raw_fact_receipt WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_id) >= 2) q) AS colliding_ids
UNION ALL
SELECT 'raw_fact_purchase' AS table_name, 'product_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_fact_purchase WHERE product_id <> regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS k FROM raw_fact_purchase WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_id) >= 2) q) AS colliding_ids
UNION ALL
SELECT 'raw_fact_purchase' AS table_name, 'supplier_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_fact_purchase WHERE supplier_id <> regexp_replace(supplier_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(supplier_id, '^\s+|\s+$', '', 'g') AS k FROM raw_fact_purchase WHERE supplier_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT supplier_id) >= 2) q) AS colliding_ids
UNION ALL
SELECT 'raw_dim_product' AS table_name, 'product_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_dim_product WHERE product_id <> regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS k FROM raw_dim_product WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_id) >= 2) q) AS colliding_ids
UNION ALL
SELECT 'raw_dim_product' AS table_name, 'supplier_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_dim_product WHERE supplier_id <> regexp_replace(supplier_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(supplier_id, '^\s+|\s+$', '', 'g') AS k FROM raw_dim_product WHERE supplier_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT supplier_id) >= 2) q) AS colliding_ids
UNION ALL
SELECT 'raw_dim_customer' AS table_name, 'customer_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_dim_customer WHERE customer_id <> regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS padded_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS k FROM raw_dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2) q) AS colliding_ids
