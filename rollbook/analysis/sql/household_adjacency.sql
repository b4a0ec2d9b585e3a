WITH encoded AS (
    SELECT file_year AS year, s.id AS i, t.id AS j
    FROM network_ties
    JOIN node_mapping s ON s.label = source_label
    JOIN node_mapping t ON t.label = target_label
    WHERE layer = 401 AND file_year BETWEEN 2009 AND 2023
)
SELECT year, i, j FROM encoded UNION SELECT year, j, i FROM encoded
