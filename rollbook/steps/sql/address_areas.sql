-- The area codes of every address in every year in which it has any.
WITH padded AS (
    SELECT DISTINCT substr(heading, 3)::INT AS year, object_type, object_id,
           repeat('0', greatest(8 - length(code), 0)) || code AS code
    FROM (UNPIVOT object_areas ON COLUMNS('^bc') INTO NAME heading VALUE code)
    WHERE code <> 'NA'
)
SELECT year, object_type, object_id, 'GM' || left(code, 4) AS gemeente_code,
       'WK' || left(code, 6) AS wijk_code, 'BU' || left(code, 8) AS buurt_code
FROM padded
