SELECT m.year, household, count(*) AS size, list(label ORDER BY label) AS members,
       count(label_hkw) AS earners,
       CASE earners WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'multiple' END AS earner_class,
       CASE WHEN earners = 0 THEN -1
            WHEN earners = count(income_value) THEN avg(income_value) END AS household_income
FROM active_members m
LEFT JOIN latest_earner_incomes e ON e.year = m.year AND label_hkw = label
WHERE m.year >= 2011
GROUP BY m.year, household
