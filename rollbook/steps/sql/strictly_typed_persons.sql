SELECT DISTINCT file_year AS year, label, gender::TINYINT AS gender, birth_year::SMALLINT
           AS birth_year,
       migrant_generation::TINYINT AS migrant_generation,
       number_of_parents_from_abroad::TINYINT AS number_of_parents_from_abroad
FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM validate_person_records v
                  WHERE v.label = p.label AND v.year = file_year)
