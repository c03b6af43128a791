-- stage_extracts: the staged sales extract equals its source table.
SELECT * FROM raw_fact_sales
