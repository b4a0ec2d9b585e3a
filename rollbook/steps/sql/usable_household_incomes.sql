SELECT *
FROM (SELECT row_no, file_year AS year, label_hkw,
             if(isnan(income_value), NULL, income_value) AS income_value, income_percentile
      FROM household_incomes)
WHERE (income_value > 9.9999e9 OR income_percentile < 1) IS NOT TRUE
