SELECT DISTINCT file_year AS year, label, individual_income_gross AS income
FROM personal_incomes
WHERE NOT isnan(individual_income_gross) AND individual_income_gross <= 9.9999e9
