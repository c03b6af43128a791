-- warehouse_receipt_mix: units received per warehouse and month, by status.
SELECT warehouse_id, CAST(date_trunc('month', receipt_date) AS DATE) AS month,
       CAST(COALESCE(sum(received_quantity) FILTER (WHERE receipt_status = 'Complete'), 0) AS BIGINT) AS complete_units,
       CAST(COALESCE(sum(received_quantity) FILTER (WHERE receipt_status = 'Partial'), 0) AS BIGINT) AS partial_units,
       CAST(COALESCE(sum(received_quantity) FILTER (WHERE receipt_status = 'Damaged'), 0) AS BIGINT) AS damaged_units,
       CAST(COALESCE(sum(received_quantity) FILTER (
           WHERE receipt_status IS NULL OR receipt_status NOT IN ('Complete', 'Partial', 'Damaged')), 0) AS BIGINT) AS other_units
FROM receipts_once GROUP BY ALL
