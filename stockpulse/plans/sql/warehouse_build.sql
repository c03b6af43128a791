-- warehouse_build: published row counts (repeated staging rows kept once).
SELECT 'dim_supplier' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT * FROM raw_dim_supplier)
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM raw_dim_customer)
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM raw_dim_product)
UNION ALL SELECT 'fact_purchase', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM raw_fact_purchase)
UNION ALL SELECT 'fact_receipt', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM raw_fact_receipt)
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM raw_fact_sales)
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM calendar_full
UNION ALL SELECT 'fact_inventory_snapshot', CAST(count(*) AS BIGINT) FROM snap
