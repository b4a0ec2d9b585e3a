SELECT r.year, household, label, label_hkw IS NOT NULL AS is_earner,
       size, earners, earner_class, household_income
FROM (SELECT *, unnest(members) AS label FROM household_rollup) r
LEFT JOIN latest_earner_incomes e ON e.year = r.year AND label_hkw = label
