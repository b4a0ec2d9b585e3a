SELECT year, count(label) AS file_rows, count(DISTINCT label) AS people,
       count(DISTINCT label) FILTER (first_year = year) AS new_people,
       sum(count(DISTINCT label) FILTER (first_year = year)) OVER (ORDER BY year)::BIGINT
           AS cumulative_people
FROM study_years
LEFT JOIN (SELECT label, file_year, min(file_year) OVER (PARTITION BY label) AS first_year
           FROM persons WHERE file_year BETWEEN 2009 AND 2023) ON file_year = year
GROUP BY year
