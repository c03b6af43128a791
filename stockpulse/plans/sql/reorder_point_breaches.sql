-- reorder_point_breaches: ledger days below each product's reorder point, from its first movement on.
SELECT p.product_id, p.reorder_point_qty,
       CAST(count(s.snapshot_date) FILTER (WHERE s.quantity_on_hand < p.reorder_point_qty) AS BIGINT) AS breach_days,
       min(s.snapshot_date) FILTER (WHERE s.quantity_on_hand < p.reorder_point_qty) AS first_breach_date
FROM dim_product p LEFT JOIN snap s ON s.product_id = regexp_replace(p.product_id, '^\s+|\s+$', '', 'g')
    AND (s.cumulative_received_qty <> 0 OR s.cumulative_sold_qty <> 0)
GROUP BY p.product_id, p.reorder_point_qty
