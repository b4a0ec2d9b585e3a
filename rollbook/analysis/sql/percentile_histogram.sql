SELECT year, household_income_percentile, count(*) AS people,
       min(household_income) AS min_income, max(household_income) AS max_income
FROM income_nodes
WHERE household_income_percentile IS NOT NULL
GROUP BY ALL
