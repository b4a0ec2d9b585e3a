WITH steps AS (
    SELECT layer_group, year, count(*) AS before, lead(year) OVER later AS next_year,
           lead(count(*)) OVER later AS after
    FROM grouped_undirected_edges GROUP BY layer_group, year
    WINDOW later AS (PARTITION BY layer_group ORDER BY year)
), lasting AS (
    SELECT layer_group, a.year, b.year AS next_year, count(*) AS n
    FROM grouped_undirected_edges a JOIN grouped_undirected_edges b USING (layer_group, i, j)
    GROUP BY ALL
)
SELECT layer_group, year, next_year, coalesce(n, 0) AS kept, before - kept AS lost,
       after - kept AS gained, kept / (kept + lost + gained) AS jaccard
FROM steps LEFT JOIN lasting USING (layer_group, year, next_year)
WHERE next_year IS NOT NULL
