SELECT year, label_hkw, row_no, income_value, income_percentile
FROM usable_household_incomes
QUALIFY row_no = max(row_no) OVER (PARTITION BY year, label_hkw)
