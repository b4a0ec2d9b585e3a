SELECT year, label, income, 100 * (rank - 1) // ranked + 1 AS percentile FROM personal_income_ranks
