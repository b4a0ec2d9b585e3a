SELECT DISTINCT year, p.label,
       try_cast(regexp_extract(p.gender, '^ *([0-9]+) *$', 1) AS TINYINT) AS gender,
       try_cast(regexp_extract(p.birth_year, '^ *([0-9]+) *$', 1) AS SMALLINT) AS birth_year,
       try_cast(regexp_extract(p.migrant_generation, '^ *([0-9]+) *$', 1) AS TINYINT)
           AS migrant_generation,
       try_cast(regexp_extract(p.number_of_parents_from_abroad, '^ *([0-9]+) *$', 1) AS TINYINT)
           AS number_of_parents_from_abroad,
       active
FROM persons p JOIN base_nodes b ON b.label = p.label AND year = file_year
