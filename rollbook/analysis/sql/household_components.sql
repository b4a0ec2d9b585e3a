-- Everyone without a lower neighbour floods the higher ids around them; the lowest flood wins.
WITH RECURSIVE flood(year, id, root) AS (
    SELECT year, i, i FROM household_adjacency GROUP BY year, i HAVING min(j) >= i
    UNION
    SELECT f.year, a.j, f.root
    FROM flood f JOIN household_adjacency a ON a.year = f.year AND a.i = f.id AND a.j > f.root
)
SELECT year, label, id, coalesce(root, id) AS household,
       count(*) OVER (PARTITION BY year, coalesce(root, id)) AS members
FROM study_years
JOIN node_mapping ON true
LEFT JOIN (SELECT year, id, min(root) AS root FROM flood GROUP BY ALL) USING (year, id)
