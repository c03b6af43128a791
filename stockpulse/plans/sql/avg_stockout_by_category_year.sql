-- avg_stockout_by_category_year: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT category, year, CAST(CAST(CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (sum(stockout_days)) IS NULL THEN NULL ELSE sign((sum(stockout_days))::HUGEINT) * sign((count(*))::HUGEINT) * ((200 * abs((sum(stockout_days))::HUGEINT) + abs((count(*))::HUGEINT)) // (2 * abs((count(*))::HUGEINT))) END AS DECIMAL(38, 0)) / 100 AS DECIMAL(20, 2)) AS avg_stockout_days FROM stockouts_by_year GROUP BY category, year
