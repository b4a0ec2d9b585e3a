SELECT year, count(label) AS registered, count(*) FILTER (dead) AS removed_as_dead,
       count(*) FILTER (NOT dead AND id IS NULL) AS outside_universe,
       count(id) FILTER (NOT dead) AS active_people
FROM study_years LEFT JOIN registered_people USING (year) LEFT JOIN node_mapping USING (label)
GROUP BY year
