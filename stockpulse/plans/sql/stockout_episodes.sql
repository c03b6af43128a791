-- stockout_episodes: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
marked AS (
    SELECT *, CASE WHEN is_out AND NOT COALESCE(lag(is_out) OVER w, FALSE) THEN 1 ELSE 0 END AS starts
    FROM stockout_flags WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY snapshot_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
)
SELECT product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, CAST(min(quantity_on_hand) AS INTEGER) AS min_on_hand
FROM runs WHERE is_out GROUP BY product_id, run
