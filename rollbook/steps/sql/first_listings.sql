SELECT label, min(file_year) AS first_year
FROM persons WHERE file_year BETWEEN 2009 AND 2023 GROUP BY label
