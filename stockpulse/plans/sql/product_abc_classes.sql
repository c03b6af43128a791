-- product_abc_classes: dimension products by revenue, cut where 80% and 95% of it is reached.
, revenue AS (
    SELECT d.product_id, CAST(COALESCE((SELECT sum(s.sales) FROM sales_once s
                                        WHERE regexp_replace(s.product_id, '^\s+|\s+$', '', 'g') = regexp_replace(d.product_id, '^\s+|\s+$', '', 'g')),
                                       0) AS DECIMAL(22, 2)) AS revenue
    FROM dim_product d
),
ranked AS (
    SELECT *, row_number() OVER o AS revenue_rank, sum(revenue) OVER o - revenue AS earlier, sum(revenue) OVER () AS total
    FROM revenue WINDOW o AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, revenue, revenue_rank,
       CASE WHEN earlier * 100 < total * 80 THEN 'A' WHEN earlier * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
