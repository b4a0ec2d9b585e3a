WITH everyone AS (
    SELECT year, buurt_code, wijk_code, gemeente_code,
           coalesce(migrant_generation, -1)::TINYINT AS origin,
           coalesce(ceil(household_income_percentile / 20), -1)::INT AS quintile
    FROM node_panel WHERE active AND year >= 2011
), at_buurt AS (
    SELECT *, 'buurt' AS area_level, buurt_code AS area_code,
           count(buurt_code) OVER (PARTITION BY year, buurt_code, origin, quintile) AS people
    FROM everyone
), at_wijk AS (
    SELECT * REPLACE ('wijk' AS area_level, wijk_code AS area_code,
           count(wijk_code) OVER (PARTITION BY year, wijk_code, origin, quintile) AS people)
    FROM (FROM at_buurt WHERE people < 10)
), at_gemeente AS (
    SELECT * REPLACE ('gemeente' AS area_level, gemeente_code AS area_code,
           count(gemeente_code) OVER (PARTITION BY year, gemeente_code, origin, quintile) AS people)
    FROM (FROM at_wijk WHERE people < 10)
), at_country AS (
    SELECT * REPLACE ('country' AS area_level, 'ALL' AS area_code,
           count(*) OVER (PARTITION BY year, origin, quintile) AS people)
    FROM (FROM at_gemeente WHERE people < 10)
)
SELECT DISTINCT year, area_level, area_code, origin AS migrant_generation,
       quintile AS income_quintile, people
FROM (FROM at_buurt UNION ALL FROM at_wijk UNION ALL FROM at_gemeente UNION ALL FROM at_country)
WHERE people >= 10
