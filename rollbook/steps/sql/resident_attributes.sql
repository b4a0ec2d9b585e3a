SELECT year, label, gender, birth_year, migrant_generation, number_of_parents_from_abroad,
       individual_income_gross, individual_income_percentile, socioeconomic_situation,
       educ_weight, educ_level
FROM base_nodes
LEFT JOIN (SELECT DISTINCT file_year AS year,
                  * REPLACE (if(isnan(individual_income_gross), NULL, individual_income_gross)
                      AS individual_income_gross)
           FROM personal_incomes) USING (year, label)
LEFT JOIN education_nodes USING (year, label)
WHERE active
