-- snapshot_incremental_refresh: the refreshed snapshot equals a full rebuild.

SELECT * FROM snap
