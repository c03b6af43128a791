-- customer_retention: product-limit estimate of the time until a customer stops buying.
, spans AS (
    SELECT customer_id, min(order_date) AS f, max(order_date) AS l, (SELECT max(order_date) FROM fact_sales) - 365 AS c
    FROM fact_sales GROUP BY customer_id
),
times AS (SELECT CASE WHEN l < c THEN l - f ELSE c - f END AS days, l < c AS gone FROM spans WHERE f <= c),
steps AS (
    SELECT days, (SELECT count(*) FROM times o WHERE o.days >= t.days) AS at_risk, count(*) FILTER (WHERE gone) AS lost
    FROM times t GROUP BY days HAVING count(*) FILTER (WHERE gone) > 0
)
SELECT CAST(days AS INTEGER) AS days, at_risk, lost, product(1 - lost / at_risk) OVER (ORDER BY days) AS retention FROM steps
