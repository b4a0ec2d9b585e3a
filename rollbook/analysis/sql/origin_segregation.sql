WITH counts AS (
    SELECT year, gemeente_code, count(*) FILTER (migrant_generation > 0) AS m, count(*) - m AS o
    FROM base_nodes JOIN home_locations USING (year, label)
    WHERE active AND migrant_generation IS NOT NULL AND buurt_code IS NOT NULL
    GROUP BY year, gemeente_code, buurt_code
), totals AS (
    SELECT year, gemeente_code, sum(m)::BIGINT AS migrants, sum(o)::BIGINT AS others
    FROM counts GROUP BY ALL
)
SELECT year, gemeente_code, count(*) AS neighbourhoods, migrants, others,
       sum(abs(m / nullif(migrants, 0) - o / nullif(others, 0))) / 2 AS dissimilarity,
       sum(m / nullif(migrants, 0) * m / (m + o)) AS isolation
FROM counts JOIN totals USING (year, gemeente_code)
GROUP BY year, gemeente_code, migrants, others
