-- stream_receipt_ingest: one typed receipt per receipt_id.
SELECT DISTINCT * FROM fact_receipt
