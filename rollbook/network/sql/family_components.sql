-- Everyone takes over the lowest id among their relatives until nothing changes.
WITH RECURSIVE arcs AS (
    SELECT year, unnest([i, j]) AS a, unnest([j, i]) AS b
    FROM grouped_undirected_edges WHERE layer_group = 'family'
), lowest(year, id, family) USING KEY (year, id) AS (
    SELECT DISTINCT year, a, a FROM arcs
    UNION ALL
    (SELECT arcs.year, b, min(changed.family)
     FROM lowest changed
     JOIN arcs ON arcs.year = changed.year AND a = changed.id
     JOIN recurring.lowest held ON held.year = arcs.year AND held.id = b
     WHERE changed.family < held.family
     GROUP BY arcs.year, b)
)
SELECT year, id, family, count(*) OVER (PARTITION BY year, family) AS members FROM lowest
