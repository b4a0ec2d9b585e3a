WITH records AS (
    SELECT DISTINCT file_year AS year, label, if(isnan(educ_weight), NULL, educ_weight)
           AS educ_weight,
           CASE WHEN file_year <= 2012 THEN legacy_code
                WHEN file_year <= 2018 THEN level_code_2016
                ELSE level_code_2021 END AS source_code
    FROM education_records
)
SELECT records.*,
       nullif(left(CASE WHEN year <= 2012 THEN level_code ELSE source_code END, 1), '')
           AS educ_level,
       year > 2012 OR course IS NOT NULL AS kept
FROM records
LEFT JOIN course_levels ON course = repeat('0', greatest(5 - length(source_code), 0)) || source_code
