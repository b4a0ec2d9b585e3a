SELECT DISTINCT label, file_year AS year,
       try_cast(trunc(individual_income_gross) AS BIGINT) AS individual_income_gross,
       individual_income_percentile::BIGINT AS individual_income_percentile, socioeconomic_situation
FROM personal_incomes
