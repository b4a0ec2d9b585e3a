WITH described AS (
    SELECT year, id, unnest(['gender', 'migrant_generation', 'educ_level', 'age_band']) AS attribute,
           unnest([coalesce(value, 'unknown') FOR value IN [
               gender::TEXT, migrant_generation::TEXT, educ_level,
               (floor((year - birth_year) / 10)::INT * 10)::TEXT]]) AS value
    FROM base_nodes LEFT JOIN education_nodes USING (year, label)
    WHERE active
), cells AS (
    SELECT e.year, layer_group, a.attribute, a.value AS from_value, b.value AS to_value,
           count(*) AS ties
    FROM (SELECT year, layer_group, unnest([i, j]) AS tail, unnest([j, i]) AS head
          FROM grouped_undirected_edges) e
    JOIN described a ON a.year = e.year AND a.id = tail
    JOIN described b ON b.year = e.year AND b.id = head AND b.attribute = a.attribute
    GROUP BY ALL
)
SELECT *, ties / sum(ties) OVER (PARTITION BY year, layer_group, attribute, from_value) AS share,
       share * sum(ties) OVER (PARTITION BY year, layer_group, attribute)
           / sum(ties) OVER (PARTITION BY year, layer_group, attribute, to_value) AS lift
FROM cells
