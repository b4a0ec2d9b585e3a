SELECT year, id, household FROM household_components c
WHERE EXISTS (SELECT 1 FROM household_adjacency a WHERE a.year = c.year AND i = id)
