-- order_service_level: order lines shipped in full and on time.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, ship_mode, count(*) AS lines,
       count(*) FILTER (WHERE actual_qty_sold >= quantity) AS lines_in_full,
       count(*) FILTER (WHERE actual_ship_date <= ship_date) AS lines_on_time,
       count(*) FILTER (WHERE actual_qty_sold >= quantity AND actual_ship_date <= ship_date) AS lines_in_full_on_time
FROM sales_once GROUP BY ALL
