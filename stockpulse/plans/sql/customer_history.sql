-- customer_history: details of each order day, repeats of the day before taken out.
, filled AS (
    SELECT customer_id, order_date, row_id,
           customer_name, segment, country, city, state, postal_code, region
    FROM (SELECT customer_id, order_date, row_id,
                 COALESCE(last_value(customer_name IGNORE NULLS) OVER p, first_value(customer_name IGNORE NULLS) OVER f) AS customer_name,
                 COALESCE(last_value(segment IGNORE NULLS) OVER p, first_value(segment IGNORE NULLS) OVER f) AS segment,
                 COALESCE(last_value(country IGNORE NULLS) OVER p, first_value(country IGNORE NULLS) OVER f) AS country,
                 COALESCE(last_value(city IGNORE NULLS) OVER p, first_value(city IGNORE NULLS) OVER f) AS city,
                 COALESCE(last_value(state IGNORE NULLS) OVER p, first_value(state IGNORE NULLS) OVER f) AS state,
                 COALESCE(last_value(postal_code IGNORE NULLS) OVER p, first_value(postal_code IGNORE NULLS) OVER f) AS postal_code,
                 COALESCE(last_value(region IGNORE NULLS) OVER p, first_value(region IGNORE NULLS) OVER f) AS region
          FROM sales_once
          WINDOW p AS (PARTITION BY customer_id ORDER BY order_date, row_id ROWS UNBOUNDED PRECEDING),
                 f AS (PARTITION BY customer_id ORDER BY order_date, row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
),
days AS (
    SELECT *, row(customer_name, segment, country, city, state, postal_code, region) AS now FROM filled
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY row_id DESC) = 1
),
starts AS (SELECT * FROM days QUALIFY now IS DISTINCT FROM lag(now) OVER (PARTITION BY customer_id ORDER BY order_date))
SELECT customer_id, order_date AS valid_from, CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS DATE) AS valid_to,
       customer_name, segment, country, city, state, postal_code, region
FROM starts
