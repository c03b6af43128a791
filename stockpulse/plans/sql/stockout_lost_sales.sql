-- stockout_lost_sales: lines ordered on days whose closing balance is a stockout.
SELECT f.product_id, CAST(date_trunc('month', s.order_date) AS DATE) AS month,
       CAST(sum(s.quantity) AS BIGINT) AS units_ordered, CAST(sum(s.sales) AS DECIMAL(22, 2)) AS sales_value
FROM sales_once s JOIN stockout_flags f
  ON f.snapshot_date = s.order_date AND f.product_id = regexp_replace(s.product_id, '^\s+|\s+$', '', 'g')
WHERE f.is_out GROUP BY ALL
