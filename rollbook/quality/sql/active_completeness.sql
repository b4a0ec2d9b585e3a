SELECT y.year, c.active, has_birth_year, count(label) AS people
FROM study_years y
JOIN (VALUES (true, true), (true, false), (false, true), (false, false))
    AS c(active, has_birth_year) ON true
LEFT JOIN base_nodes b
    ON b.year = y.year AND b.active = c.active AND (birth_year IS NOT NULL) = has_birth_year
GROUP BY ALL
