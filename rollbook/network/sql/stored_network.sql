WITH sent AS (
    SELECT n.year, i AS id, count(*) AS ties_out, count(*) FILTER (active) AS ties_to_active,
           min(label) AS lowest_target_label
    FROM layered_network n JOIN base_nodes b ON b.year = n.year AND b.id = j
    GROUP BY n.year, i
), received AS (
    SELECT year, j AS id, count(*) AS ties_in FROM layered_network GROUP BY year, j
)
SELECT year, id, label, active, coalesce(ties_out, 0) AS ties_out, coalesce(ties_in, 0) AS ties_in,
       coalesce(ties_to_active, 0) AS ties_to_active, lowest_target_label
FROM base_nodes LEFT JOIN sent USING (year, id) LEFT JOIN received USING (year, id)
