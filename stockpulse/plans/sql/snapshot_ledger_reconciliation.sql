-- snapshot_ledger_reconciliation: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
ids AS (SELECT DISTINCT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid FROM dim_product WHERE product_id IS NOT NULL),
last_day AS (SELECT product_id, quantity_on_hand FROM snap WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap)),
ledger AS (SELECT pid, sum(qin) - sum(qout) AS led FROM moves GROUP BY pid),
joined AS (
    SELECT i.pid AS product_id, CAST(COALESCE(l.quantity_on_hand, 0) AS BIGINT) AS snapshot_on_hand,
           CAST(COALESCE(g.led, 0) AS BIGINT) AS ledger_on_hand
    FROM ids i LEFT JOIN last_day l ON l.product_id = i.pid LEFT JOIN ledger g ON g.pid = i.pid
)
SELECT product_id, snapshot_on_hand, ledger_on_hand, ledger_on_hand - snapshot_on_hand AS difference
FROM joined WHERE ledger_on_hand <> snapshot_on_hand
