-- customer_master: ids linked by place and by names at most one slip apart, with their revenue.
, people AS (
    SELECT DISTINCT customer_id AS id, lower(trim(regexp_replace(customer_name, '\s+', ' ', 'g'))) AS n,
           nullif(lower(trim(regexp_replace(city, '\s+', ' ', 'g'))), '') AS c, nullif(lower(trim(regexp_replace(state, '\s+', ' ', 'g'))), '') AS s
    FROM dim_customer
),
links AS (SELECT a.id AS a, b.id AS b FROM people a JOIN people b ON a.c = b.c AND a.s = b.s AND damerau_levenshtein(a.n, b.n) <= 1),
masters AS (
    SELECT id, min(m) AS m FROM (
        WITH RECURSIVE reach(id, m) AS (
            SELECT id, id FROM people UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.m
        ) SELECT * FROM reach) GROUP BY id
),
revenue AS (SELECT customer_id AS id, sum(sales) AS r FROM sales_once GROUP BY 1)
SELECT m AS master_customer_id, list_sort(list(DISTINCT id)) AS customer_ids, CAST(COALESCE(sum(r), 0) AS DECIMAL(22, 2)) AS revenue
FROM masters LEFT JOIN revenue USING (id) GROUP BY m
