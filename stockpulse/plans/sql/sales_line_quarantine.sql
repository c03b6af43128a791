-- sales_line_quarantine: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
lines AS (SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_id) = 1),
pids AS (SELECT DISTINCT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid FROM dim_product)
SELECT row_id, 'unknown_customer' AS reason FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = l.customer_id)
UNION ALL SELECT row_id, 'unknown_product' FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM pids p WHERE p.pid = regexp_replace(l.product_id, '^\s+|\s+$', '', 'g'))
UNION ALL SELECT row_id, 'missing_amount' FROM lines WHERE sales IS NULL
UNION ALL SELECT row_id, 'missing_units' FROM lines WHERE actual_qty_sold IS NULL
