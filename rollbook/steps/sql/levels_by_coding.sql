SELECT file_year AS year, label, nullif(left(level_code_2016, 1), '') AS level_2016,
       nullif(left(level_code_2021, 1), '') AS level_2021
FROM education_records
