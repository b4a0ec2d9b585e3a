-- Per sheet row and variable, the number in its first code cell and the text of its first name
-- cell.
WITH flat AS (
    SELECT file_year AS year, row_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS c
    FROM municipality_sheets
), classified AS (
    SELECT year, row_no, place, c.cell AS cell, lower(trim(c.heading, ' ')) AS heading,
           CASE WHEN heading LIKE 'gemeente%' THEN 'gemeente_code'
                WHEN heading LIKE 'landsde%' THEN 'landsdeel'
                WHEN heading LIKE 'provincie%' THEN 'provincie'
                WHEN heading LIKE 'corop%' THEN 'coropgebied'
                WHEN heading LIKE 'sted%' THEN 'stedgem' END AS variable,
           heading LIKE '%naam' OR heading LIKE '%omschrijving' AS is_name
    FROM flat
), firsts AS (
    SELECT *, regexp_replace(regexp_replace(trim(cell, ' '), '^(LD|PV|CR)', ''), '\.0$', '') AS bare
    FROM classified WHERE variable IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY row_no, variable, is_name)
), paired AS (
    SELECT year, row_no, variable,
           max(CASE WHEN NOT is_name AND regexp_full_match(bare, '[0-9]{1,9}')
                    THEN bare::INT END) AS number,
           max(CASE WHEN is_name THEN cell END) AS name
    FROM firsts GROUP BY ALL
)
SELECT * FROM paired
WHERE row_no IN (SELECT row_no FROM paired WHERE variable = 'gemeente_code' AND number IS NOT NULL)
