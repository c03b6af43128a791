-- calendar_catch_up: every day from the first to the last that the base calendar or a fact's date needs.
, needed AS (
    SELECT full_date AS d FROM calendar_base
    UNION ALL SELECT order_date FROM fact_sales
    UNION ALL SELECT actual_ship_date FROM fact_sales
    UNION ALL SELECT receipt_date FROM fact_receipt
),
days AS (SELECT unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM needed)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year_num, CAST(quarter(d) AS INTEGER) AS quarter_num,
       CAST(month(d) AS INTEGER) AS month_num, strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day_num,
       strftime(d, '%A') AS day_name, CAST(week(d) AS INTEGER) AS week_of_year, isodow(d) IN (6, 7) AS is_weekend
FROM days
