-- distinct_values: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT DISTINCT CAST(segment AS VARCHAR) AS value FROM raw_dim_customer
