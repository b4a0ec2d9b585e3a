SELECT year, i, j FROM encoded_household_ties
UNION ALL SELECT year, j, i FROM encoded_household_ties
