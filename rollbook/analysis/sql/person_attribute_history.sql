SELECT label, min(year) AS from_year, max(year) AS to_year, active, buurt_code, educ_level
FROM (SELECT label, year, active, buurt_code, educ_level,
             year - row_number() OVER (PARTITION BY label, active, buurt_code, educ_level
                                       ORDER BY year) AS run
      FROM base_nodes
      LEFT JOIN home_locations USING (year, label)
      LEFT JOIN education_nodes USING (year, label))
GROUP BY label, active, buurt_code, educ_level, run
