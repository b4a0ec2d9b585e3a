WITH RECURSIVE reached(year, id, steps, nearest_id) USING KEY (year, id) AS (
    SELECT DISTINCT file_year, id, 0, id
    FROM personal_incomes JOIN node_mapping USING (label)
    WHERE individual_income_percentile BETWEEN 91 AND 100
    UNION ALL
    (SELECT c.year, j, min(r.steps) + 1, min(r.nearest_id)
     FROM reached r
     JOIN contact_arcs c ON c.year = r.year AND i = r.id
     ANTI JOIN recurring.reached known ON known.year = c.year AND known.id = j
     GROUP BY c.year, j)
)
SELECT year, id, steps, nearest_id
FROM study_years JOIN node_mapping ON true LEFT JOIN reached USING (year, id)
WHERE year >= 2011
