SELECT *, people / sum(people) OVER (PARTITION BY year, from_decile) AS share
FROM (SELECT a.year, ceil(a.household_income_percentile / 10)::INT AS from_decile,
             ceil(b.household_income_percentile / 10)::INT AS to_decile, count(*) AS people
      FROM income_nodes a JOIN income_nodes b ON b.label = a.label AND b.year = a.year + 5
      WHERE from_decile IS NOT NULL AND to_decile IS NOT NULL
      GROUP BY ALL)
