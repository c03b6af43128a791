-- fact_receipt_merge: one typed receipt per receipt_id (deliveries of a receipt_id are copies).
SELECT DISTINCT * FROM fact_receipt
