WITH steps AS (
    SELECT year, active AS is_active, lag(active) OVER life AS was_active,
           bool_or(active) OVER (life ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_back,
           coalesce(birth_year >= year - 1, false) AS is_baby,
           EXISTS (SELECT 1 FROM deaths d
                   WHERE d.label = b.label AND death_date <= year || '0101') AS is_dead
    FROM base_nodes b
    WINDOW life AS (PARTITION BY label ORDER BY year)
)
SELECT year, count(*) FILTER (was_active) AS opening,
       count(*) FILTER (is_active AND NOT is_back AND is_baby) AS born,
       count(*) FILTER (is_active AND NOT is_back AND NOT is_baby) AS arrived,
       count(*) FILTER (is_active AND NOT was_active AND is_back) AS returned,
       count(*) FILTER (was_active AND NOT is_active AND is_dead) AS died,
       count(*) FILTER (was_active AND NOT is_active AND NOT is_dead) AS departed,
       count(*) FILTER (is_active) AS closing
FROM study_years LEFT JOIN steps USING (year)
WHERE year >= 2010
GROUP BY year
