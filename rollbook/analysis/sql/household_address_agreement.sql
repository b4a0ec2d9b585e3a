WITH places AS (
    SELECT DISTINCT year, household, [object_type, object_id] AS address
    FROM active_members JOIN home_locations USING (year, label)
    WHERE object_type IS NOT NULL AND object_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY year, household) AS its_addresses,
           count(*) OVER (PARTITION BY year, address) AS its_households
    FROM places
)
SELECT year, count(DISTINCT household) AS households, count(DISTINCT address) AS addresses,
       count(DISTINCT household) FILTER (its_addresses > 1) AS split_households,
       count(DISTINCT address) FILTER (its_households > 1) AS shared_addresses,
       count(*) FILTER (its_addresses = 1 AND its_households = 1) AS exact_matches
FROM counted
GROUP BY year
