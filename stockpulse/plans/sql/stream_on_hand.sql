-- stream_on_hand: all-time received, sold and on hand per trimmed product.
SELECT pid AS product_id, CAST(sum(qin) AS BIGINT) AS total_received, CAST(sum(qout) AS BIGINT) AS total_sold,
       CAST(sum(qin) - sum(qout) AS BIGINT) AS on_hand, max(d) AS last_movement_date
FROM moves GROUP BY pid
