-- Warehouse views over the six staging tables, written for DuckDB as an
-- independent statement of what the Spark jobs compute. Every report query in
-- this folder is appended to this list of common table expressions.
dim_supplier AS (
    SELECT supplier_id, supplier_name, CAST(lead_time_days AS INTEGER) AS lead_time_days
    FROM raw_dim_supplier
),
dim_customer AS (
    SELECT customer_id, customer_name, segment, region, city, state, country
    FROM raw_dim_customer
),
dim_product AS (
    SELECT product_id, product_name, category, sub_category, supplier_id, supplier_name,
           default_warehouse_id, CAST(lead_time_days AS INTEGER) AS lead_time_days,
           CAST(trim(replace(replace(avg_unit_price, '$', ''), ',', '')) AS DECIMAL(12, 2)) AS avg_unit_price,
           CAST(trim(replace(replace(standard_unit_cost, '$', ''), ',', '')) AS DECIMAL(12, 2)) AS standard_unit_cost,
           CAST(reorder_point_qty AS INTEGER) AS reorder_point_qty,
           CAST(target_stock_qty AS INTEGER) AS target_stock_qty
    FROM raw_dim_product
),
fact_purchase AS (
    SELECT purchase_order_id, product_id, supplier_id, supplier_name,
           CAST(strptime(trim(order_date), '%Y-%m-%d') AS DATE) AS order_date,
           CAST(strptime(trim(expected_delivery_date), '%Y-%m-%d') AS DATE) AS expected_delivery_date,
           CAST(order_quantity AS INTEGER) AS order_quantity,
           CAST(trim(replace(replace(unit_cost, '$', ''), ',', '')) AS DECIMAL(12, 2)) AS unit_cost,
           CAST(trim(replace(replace(total_cost, '$', ''), ',', '')) AS DECIMAL(14, 2)) AS total_cost,
           status
    FROM raw_fact_purchase
),
fact_receipt AS (
    SELECT receipt_id, purchase_order_id, product_id, warehouse_id,
           CAST(strptime(trim(receipt_date), '%Y-%m-%d') AS DATE) AS receipt_date,
           CAST(received_quantity AS INTEGER) AS received_quantity, receipt_status
    FROM raw_fact_receipt
),
fact_sales AS (
    SELECT CAST(row_id AS BIGINT) AS row_id, order_id,
           CAST(strptime(trim(order_date), '%d/%m/%Y') AS DATE) AS order_date,
           CAST(strptime(trim(ship_date), '%Y-%m-%d') AS DATE) AS ship_date,
           ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region,
           product_id, category, sub_category, product_name,
           CAST(trim(replace(replace(sales, '$', ''), ',', '')) AS DECIMAL(12, 2)) AS sales,
           CAST(quantity AS INTEGER) AS quantity, CAST(actual_qty_sold AS INTEGER) AS actual_qty_sold,
           CAST(strptime(trim(actual_ship_date), '%Y-%m-%d') AS DATE) AS actual_ship_date
    FROM raw_fact_sales
),
sales_once AS (SELECT DISTINCT * FROM fact_sales),
receipts_once AS (SELECT DISTINCT * FROM fact_receipt),
calendar_base AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year_num,
           CAST(quarter(d) AS INTEGER) AS quarter_num,
           CAST(month(d) AS INTEGER) AS month_num,
           strftime(d, '%B') AS month_name,
           CAST(day(d) AS INTEGER) AS day_num,
           strftime(d, '%A') AS day_name,
           CAST(week(d) AS INTEGER) AS week_of_year,
           isodow(d) IN (6, 7) AS is_weekend
    FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) AS t(d)
),
calendar_more AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year_num,
           CAST(quarter(d) AS INTEGER) AS quarter_num,
           CAST(month(d) AS INTEGER) AS month_num,
           strftime(d, '%B') AS month_name,
           CAST(day(d) AS INTEGER) AS day_num,
           strftime(d, '%A') AS day_name,
           CAST(week(d) AS INTEGER) AS week_of_year,
           isodow(d) IN (6, 7) AS is_weekend
    FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2019-01-17', INTERVAL 1 DAY) AS t(d)
),
calendar_full AS (
    SELECT * FROM calendar_base
    UNION ALL
    SELECT * FROM calendar_more m WHERE NOT EXISTS (SELECT 1 FROM calendar_base b WHERE b.full_date = m.full_date)
),
sales_keyed AS (
    SELECT s.*, o.date_key AS order_date_key, a.date_key AS ship_date_key
    FROM fact_sales s
    LEFT JOIN calendar_full o ON o.full_date = s.order_date
    LEFT JOIN calendar_full a ON a.full_date = s.actual_ship_date
),
receipts_keyed AS (
    SELECT r.*, c.date_key AS receipt_date_key
    FROM fact_receipt r LEFT JOIN calendar_full c ON c.full_date = r.receipt_date
),
moves AS (
    SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid, receipt_date AS d,
           COALESCE(received_quantity, 0) AS qin, 0 AS qout
    FROM receipts_once
    UNION ALL
    SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g'), order_date, 0, COALESCE(actual_qty_sold, 0)
    FROM sales_once
),
moves_exact AS (
    SELECT product_id AS pid, receipt_date AS d, COALESCE(received_quantity, 0) AS qin, 0 AS qout
    FROM receipts_once
    UNION ALL
    SELECT product_id, order_date, 0, COALESCE(actual_qty_sold, 0) FROM sales_once
),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM moves),
grid_days AS (
    SELECT c.full_date, c.date_key FROM calendar_base c, bounds b WHERE c.full_date BETWEEN b.lo AND b.hi
),
grid AS (
    SELECT g.full_date, g.date_key, p.pid
    FROM grid_days g,
         (SELECT DISTINCT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid FROM dim_product
          WHERE product_id IS NOT NULL) p
),
daily_moves AS (SELECT pid, d, sum(qin) AS qin, sum(qout) AS qout FROM moves GROUP BY pid, d),
snap AS (
    SELECT g.full_date AS snapshot_date, g.date_key, g.pid AS product_id,
           CAST(sum(COALESCE(m.qin, 0)) OVER w AS INTEGER) AS cumulative_received_qty,
           CAST(sum(COALESCE(m.qout, 0)) OVER w AS INTEGER) AS cumulative_sold_qty,
           CAST(sum(COALESCE(m.qin, 0) - COALESCE(m.qout, 0)) OVER w AS INTEGER) AS quantity_on_hand
    FROM grid g LEFT JOIN daily_moves m ON m.pid = g.pid AND m.d = g.full_date
    WINDOW w AS (PARTITION BY g.pid ORDER BY g.full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
stockout_flags AS (
    SELECT s.*, (quantity_on_hand <= 0 AND (cumulative_received_qty > 0 OR cumulative_sold_qty > 0)) AS is_out
    FROM snap s
),
stockouts_by_year AS (
    SELECT p.product_id, p.category, CAST(year(f.snapshot_date) AS INTEGER) AS year,
           CAST(count(*) FILTER (WHERE f.is_out) AS BIGINT) AS stockout_days
    FROM dim_product p JOIN stockout_flags f ON f.product_id = p.product_id
    GROUP BY p.product_id, p.category, year(f.snapshot_date)
)
