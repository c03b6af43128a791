-- daily_category_movements: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
dims AS (SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS pid, category FROM dim_product)
SELECT m.d AS movement_date, p.category,
       CAST(sum(m.qin) AS BIGINT) AS units_in, CAST(sum(m.qout) AS BIGINT) AS units_out,
       CAST(sum(m.qin) - sum(m.qout) AS BIGINT) AS net_units
FROM moves m JOIN dims p ON p.pid = m.pid
GROUP BY m.d, p.category
