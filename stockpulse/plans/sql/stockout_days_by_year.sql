-- stockout_days_by_year: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT product_id, category, year, stockout_days FROM stockouts_by_year
