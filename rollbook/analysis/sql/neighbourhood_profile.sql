SELECT year, buurt_code, count(*) AS residents, avg(year - birth_year) AS mean_age,
       avg((migrant_generation > 0)::INT) AS migrant_share,
       avg(household_income_percentile) AS mean_income_percentile,
       avg((household_change_year >= year - 5)::INT) AS newcomer_share
FROM node_panel
WHERE active AND buurt_code IS NOT NULL
GROUP BY ALL
