WITH ties AS (
    SELECT file_year AS year, layer, source_label, target_label, count(*) AS n
    FROM network_ties WHERE layer IS NOT NULL AND file_year BETWEEN 2009 AND 2023 GROUP BY ALL
), judged AS (
    SELECT t.year, t.layer, t.n, a.active AND b.active AS both_active,
           CASE WHEN a.id IS NULL OR b.id IS NULL THEN 'unknown' WHEN a.id = b.id THEN 'self'
                WHEN r.n IS NOT NULL THEN 'answered' ELSE 'one_way' END AS kind
    FROM ties t
    LEFT JOIN base_nodes a ON a.year = t.year AND a.label = t.source_label
    LEFT JOIN base_nodes b ON b.year = t.year AND b.label = t.target_label
    LEFT JOIN ties r ON r.year = t.year AND r.layer = t.layer
                    AND r.source_label = t.target_label AND r.target_label = t.source_label
)
SELECT year, layer, sum(n)::BIGINT AS tie_rows, count(*) AS distinct_ties,
       count(*) FILTER (kind = 'unknown') AS unknown_end,
       count(*) FILTER (kind = 'self') AS self_ties,
       count(*) FILTER (kind = 'answered') AS answered,
       count(*) FILTER (kind = 'one_way') AS one_way,
       count(*) FILTER (kind IN ('answered', 'one_way') AND NOT both_active) AS inactive_end
FROM judged
GROUP BY year, layer
