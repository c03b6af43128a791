-- row_counts: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT 'raw_dim_supplier' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_dim_supplier
 UNION ALL SELECT 'raw_dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_dim_customer
 UNION ALL SELECT 'raw_dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_dim_product
 UNION ALL SELECT 'raw_fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_fact_sales
 UNION ALL SELECT 'raw_fact_purchase' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_fact_purchase
 UNION ALL SELECT 'raw_fact_receipt' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_fact_receipt
 UNION ALL SELECT 'dim_supplier' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_supplier
 UNION ALL SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
 UNION ALL SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_product
 UNION ALL SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_sales
 UNION ALL SELECT 'fact_purchase' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_purchase
 UNION ALL SELECT 'fact_receipt' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_receipt
