SELECT year, least((year - birth_year) // 10 * 10, 90) AS age_band,
       ceil(household_income_percentile / 20)::INT AS quintile, count(*) AS people,
       count(*) FILTER (dies) AS died, 1000 * died / people AS rate_per_1000
FROM (SELECT *, EXISTS (SELECT 1 FROM deaths d
                        WHERE d.label = p.label AND death_date <= (year + 1) || '0101') AS dies
      FROM node_panel p)
WHERE active AND household_income_percentile IS NOT NULL AND year >= birth_year
GROUP BY year, age_band, quintile
