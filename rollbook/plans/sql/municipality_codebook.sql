WITH used AS (
    SELECT * FROM sheet_values WHERE number IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY year, variable, number)
), listed AS (
    SELECT file_year AS year, list_name AS variable, caption,
           try_cast(regexp_extract(code, '^ *(?:LD|PV|CR)?([0-9]{1,9})(?:\.0)? *$', 1) AS INT)
               AS number
    FROM code_lists
    QUALIFY row_no = max(row_no) OVER (PARTITION BY year, variable, number)
)
SELECT year, variable,
       CASE WHEN variable = 'gemeente_code' THEN printf('GM%04d', number) ELSE number::TEXT END
           AS code,
       CASE WHEN year >= 2019 THEN name ELSE caption END AS caption
FROM used LEFT JOIN listed USING (year, variable, number)
