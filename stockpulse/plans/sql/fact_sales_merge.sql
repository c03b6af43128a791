-- fact_sales_merge: one typed line per row_id (deliveries of a row_id are copies).
SELECT DISTINCT * FROM fact_sales
