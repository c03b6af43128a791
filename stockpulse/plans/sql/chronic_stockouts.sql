-- chronic_stockouts: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT category, year, CAST(count(*) AS BIGINT) AS products_with_stockout_above_15_days FROM stockouts_by_year WHERE stockout_days > 15 GROUP BY category, year
