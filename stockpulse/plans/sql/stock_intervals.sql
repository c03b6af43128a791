-- stock_intervals: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
marked AS (
    SELECT *, CASE WHEN lag(cumulative_received_qty) OVER w IS DISTINCT FROM cumulative_received_qty
                     OR lag(cumulative_sold_qty) OVER w IS DISTINCT FROM cumulative_sold_qty
                   THEN 1 ELSE 0 END AS starts
    FROM snap WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY snapshot_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
)
SELECT product_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       CAST(count(*) AS INTEGER) AS days,
       min(cumulative_received_qty) AS cumulative_received_qty,
       min(cumulative_sold_qty) AS cumulative_sold_qty,
       min(quantity_on_hand) AS quantity_on_hand
FROM runs GROUP BY product_id, run
