-- stream_sales_by_day_category: revenue, lines and units per order day and line category.
SELECT order_date, category, CAST(sum(sales) AS DECIMAL(22, 2)) AS total_sales, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(COALESCE(actual_qty_sold, 0)) AS BIGINT) AS units_sold
FROM sales_once GROUP BY order_date, category
