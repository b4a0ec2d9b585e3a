SELECT *, row_number() OVER (PARTITION BY year ORDER BY income, label) AS rank,
       count(*) OVER (PARTITION BY year) AS ranked
FROM known_personal_incomes
