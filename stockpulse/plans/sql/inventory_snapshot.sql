-- inventory_snapshot: reference statement in DuckDB SQL, appended to warehouse_views.sql.

SELECT * FROM snap
