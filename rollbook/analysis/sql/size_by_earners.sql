SELECT year, size, earners, count(*) AS households,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, size, earners)::INT
           AS frequency_rank
FROM household_rollup
GROUP BY year, size, earners
