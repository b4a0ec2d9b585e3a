SELECT year, label, gender, birth_year, migrant_generation, number_of_parents_from_abroad, active
FROM base_nodes b
WHERE EXISTS (SELECT 1 FROM persons p WHERE p.label = b.label AND file_year = year)
