SELECT year, household, label, household_income
FROM income_nodes JOIN household_components USING (year, label)
