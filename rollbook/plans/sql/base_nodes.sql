WITH roster AS (
    SELECT y.year, m.label, m.id, r.dead IS FALSE AS active
    FROM study_years y
    JOIN node_mapping m ON true
    LEFT JOIN registered_people r ON r.year = y.year AND r.label = m.label
), records AS (
    SELECT DISTINCT file_year, p.label,
           try_cast(regexp_extract(gender, '^ *([0-9]+) *$', 1) AS TINYINT) AS gender,
           try_cast(regexp_extract(birth_year, '^ *([0-9]+) *$', 1) AS SMALLINT) AS birth_year,
           try_cast(regexp_extract(migrant_generation, '^ *([0-9]+) *$', 1) AS TINYINT)
               AS migrant_generation,
           try_cast(regexp_extract(number_of_parents_from_abroad, '^ *([0-9]+) *$', 1) AS TINYINT)
               AS number_of_parents_from_abroad,
           coalesce(mother_source <> 'R', false)::TINYINT AS missing_mother,
           coalesce(father_source <> 'R', false)::TINYINT AS missing_father
    FROM persons p
    LEFT JOIN parent_links l ON l.label = p.label AND l.id_source = 'R'
)
SELECT roster.*, records.* EXCLUDE (file_year, label)
FROM roster
LEFT JOIN records ON file_year = CASE WHEN active THEN year END AND records.label = roster.label
