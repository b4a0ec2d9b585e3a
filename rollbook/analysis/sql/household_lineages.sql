WITH RECURSIVE sizes AS (
    SELECT year, household, count(*) AS size FROM active_members GROUP BY ALL
), successions AS (
    SELECT t.year, t.household, next_household
    FROM household_transitions t
    JOIN sizes a ON a.year = t.year AND a.household = t.household
    JOIN sizes b ON b.year = t.year + 1 AND b.household = next_household
    WHERE 2 * people > a.size AND 2 * people > b.size
), lineages(year, household, origin_year, origin_household) AS (
    SELECT year, household, year, household FROM sizes h
    WHERE NOT EXISTS (SELECT 1 FROM successions s
                      WHERE s.year = h.year - 1 AND next_household = h.household)
    UNION ALL
    SELECT year + 1, next_household, origin_year, origin_household
    FROM lineages JOIN successions USING (year, household)
)
SELECT year, household, size, origin_year, origin_household,
       max(year) OVER (PARTITION BY origin_year, origin_household) AS last_year
FROM lineages JOIN sizes USING (year, household)
