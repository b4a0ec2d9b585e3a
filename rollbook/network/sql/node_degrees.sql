SELECT year, id, label, count(DISTINCT other) AS contacts,
       count(*) FILTER (layer_group = 'household') AS household_contacts,
       count(*) FILTER (layer_group = 'family') AS family_contacts,
       count(*) FILTER (layer_group = 'neighbour') AS neighbour_contacts,
       count(*) FILTER (layer_group = 'work') AS work_contacts,
       count(*) FILTER (layer_group = 'school') AS school_contacts
FROM study_years
JOIN node_mapping ON true
LEFT JOIN (SELECT year, layer_group, unnest([i, j]) AS id, unnest([j, i]) AS other
           FROM grouped_undirected_edges) USING (year, id)
GROUP BY year, id, label
