WITH catalog AS (
    SELECT * FROM code_lists WHERE list_name = 'layer'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY code)
)
SELECT DISTINCT n.file_year AS year, s.id AS i, t.id AS j, layer, caption AS layer_name,
       maps_to AS layer_group, (2 ^ bit_no)::BIGINT AS layer_bit
FROM network_ties n
JOIN catalog ON code = layer::TEXT AND maps_to IS NOT NULL AND bit_no BETWEEN 0 AND 62
JOIN node_mapping s ON s.label = source_label
JOIN node_mapping t ON t.label = target_label
WHERE n.file_year BETWEEN 2009 AND 2023
