SELECT *, CASE WHEN regexp_matches(valid_from, '^[0-9]{4}')
               THEN left(valid_from, 4)::SMALLINT END AS household_change_year
FROM new_year_spells
LEFT JOIN address_areas USING (year, object_type, object_id)
