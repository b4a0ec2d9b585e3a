WITH uses(source_name, key) AS (
    SELECT 'address_spells', label FROM address_spells
    UNION ALL SELECT 'deaths', label FROM deaths
    UNION ALL SELECT 'parent_links', label FROM parent_links
)
SELECT source_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, max(n) AS max_rows,
       first(key ORDER BY n DESC, key) AS top_key
FROM (SELECT *, count(*) AS n FROM uses GROUP BY ALL)
GROUP BY source_name
