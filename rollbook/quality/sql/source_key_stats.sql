WITH uses(source_name, year, key) AS (
    SELECT 'persons', file_year, label FROM persons
    UNION ALL SELECT 'personal_incomes', file_year, label FROM personal_incomes
    UNION ALL SELECT 'education_records', file_year, label FROM education_records
    UNION ALL SELECT 'household_incomes', file_year, label_hkw FROM household_incomes
    UNION ALL SELECT 'network_ties', file_year, target_label FROM network_ties
    UNION ALL SELECT 'location_nodes', year, label FROM location_nodes
)
SELECT source_name, year, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, max(n) AS max_rows,
       first(key ORDER BY n DESC, key) AS top_key
FROM (SELECT *, count(*) AS n FROM uses WHERE key IS NOT NULL GROUP BY ALL)
GROUP BY source_name, year
