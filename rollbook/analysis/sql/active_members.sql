SELECT year, label, id, household
FROM base_nodes JOIN household_components USING (year, label, id)
WHERE active
