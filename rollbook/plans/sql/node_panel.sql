SELECT year, label, id, active, gender, birth_year, migrant_generation,
       number_of_parents_from_abroad::INT AS number_of_parents_from_abroad,
       missing_mother, missing_father,
       try_cast(trunc(household_income) AS BIGINT) AS household_income, household_income_percentile,
       try_cast(trunc(individual_income_gross) AS BIGINT) AS individual_income_gross,
       individual_income_percentile::BIGINT AS individual_income_percentile,
       socioeconomic_situation, educ_weight, educ_level,
       household_change_year, gemeente_code, wijk_code, buurt_code,
       buurt_centroid_x, buurt_centroid_y, buurt_centroid_lat, buurt_centroid_lon, buurt_eff_r,
       landsdeel, provincie, coropgebied, stedgem
FROM base_nodes
LEFT JOIN income_nodes USING (year, label)
LEFT JOIN education_nodes USING (year, label)
LEFT JOIN home_locations USING (year, label)
LEFT JOIN neighbourhood_metadata USING (year, buurt_code)
LEFT JOIN municipality_metadata USING (year, gemeente_code)
