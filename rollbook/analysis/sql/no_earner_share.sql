SELECT year, count(*) AS households,
       count(*) FILTER (earners = 0) AS no_earner,
       count(*) FILTER (earners = 1) AS single_earner,
       count(*) FILTER (earners > 1) AS multiple_earner,
       coalesce(sum(size) FILTER (earners = 0), 0)::BIGINT AS people_affected,
       round_even(1000 * no_earner / households, 0) / 10 AS no_earner_percent
FROM household_rollup
GROUP BY year
