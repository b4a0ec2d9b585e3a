WITH shared AS (
    SELECT year, label, id, CASE WHEN active THEN household_income END AS household_income
    FROM base_nodes
    JOIN household_components USING (year, label, id)
    LEFT JOIN household_rollup USING (year, household)
    WHERE year >= 2011
), personal AS (
    SELECT DISTINCT file_year AS year, label,
           if(isnan(individual_income_gross), NULL, individual_income_gross)
               AS individual_income_gross,
           individual_income_percentile, socioeconomic_situation
    FROM personal_incomes
), ranks AS (
    SELECT year, label,
           100 * (row_number() OVER (PARTITION BY year ORDER BY household_income, id) - 1)
               // count(*) OVER (PARTITION BY year) + 1 AS household_income_percentile
    FROM shared WHERE household_income IS NOT NULL
)
SELECT * EXCLUDE (id)
FROM shared LEFT JOIN ranks USING (year, label) LEFT JOIN personal USING (year, label)
