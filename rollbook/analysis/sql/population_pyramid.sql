WITH people AS (
    SELECT year, unnest(['provincie', 'landsdeel', 'country']) AS region_level,
           unnest([coalesce(provincie, -1), coalesce(landsdeel, -1), 0]) AS region_code,
           CASE WHEN year >= birth_year THEN least((year - birth_year) // 5 * 5, 90)
                ELSE -1 END AS age_band,
           coalesce(gender, -1)::INT AS gender
    FROM node_panel WHERE active
)
SELECT *, count(*) AS people FROM people GROUP BY ALL
