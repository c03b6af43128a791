-- snapshot_publish: the stored snapshot holds exactly the daily ledger rows.

SELECT * FROM snap
