SELECT year, household, label, count(*) OVER (PARTITION BY year, household) AS size
FROM active_members
