-- category_year_scorecard: reference statement in DuckDB SQL, appended to warehouse_views.sql.
,
rev AS (
    SELECT c.year_num AS year, p.category, CAST(sum(s.sales) AS DECIMAL(22, 2)) AS total_sales
    FROM sales_once s JOIN calendar_full c ON c.full_date = s.order_date
    JOIN dim_product p ON p.product_id = s.product_id GROUP BY 1, 2
),
avg_out AS (
    SELECT category, year, CAST(CAST(CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (sum(stockout_days)) IS NULL THEN NULL ELSE sign((sum(stockout_days))::HUGEINT) * sign((count(*))::HUGEINT) * ((200 * abs((sum(stockout_days))::HUGEINT) + abs((count(*))::HUGEINT)) // (2 * abs((count(*))::HUGEINT))) END AS DECIMAL(38, 0)) / 100 AS DECIMAL(20, 2)) AS avg_stockout_days
    FROM stockouts_by_year GROUP BY category, year
),
chronic AS (
    SELECT category, year, count(*) AS n FROM stockouts_by_year WHERE stockout_days > 15 GROUP BY category, year
),
keys AS (SELECT category, year FROM rev UNION SELECT category, year FROM avg_out)
SELECT k.category, CAST(k.year AS INTEGER) AS year, r.total_sales, a.avg_stockout_days,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS chronic_products
FROM keys k
LEFT JOIN rev r ON r.year = k.year AND r.category IS NOT DISTINCT FROM k.category
LEFT JOIN avg_out a ON a.year = k.year AND a.category IS NOT DISTINCT FROM k.category
LEFT JOIN chronic c ON c.year = k.year AND c.category IS NOT DISTINCT FROM k.category
