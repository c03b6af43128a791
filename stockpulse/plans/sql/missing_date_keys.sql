-- missing_date_keys: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM fact_sales s WHERE NOT EXISTS
      (SELECT 1 FROM calendar_base c WHERE c.full_date = s.order_date)) AS missing_order_date_key,
  (SELECT CAST(count(*) AS BIGINT) FROM fact_sales s WHERE s.actual_ship_date IS NOT NULL AND NOT EXISTS
      (SELECT 1 FROM calendar_base c WHERE c.full_date = s.actual_ship_date)) AS missing_ship_date_key,
  (SELECT CAST(count(*) AS BIGINT) FROM fact_receipt r WHERE NOT EXISTS
      (SELECT 1 FROM calendar_base c WHERE c.full_date = r.receipt_date)) AS missing_receipt_date_key
