SELECT row_number() OVER (ORDER BY min(file_year), label) - 1 AS id, label
FROM persons
WHERE file_year BETWEEN 2009 AND 2023
GROUP BY label
