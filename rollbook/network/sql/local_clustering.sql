WITH edges AS (
    SELECT * FROM contact_arcs WHERE i < j
), corners AS (
    SELECT year, id, count(*) AS n
    FROM (SELECT ab.year, unnest([ab.i, ab.j, bc.j]) AS id
          FROM edges ab
          JOIN edges bc ON bc.year = ab.year AND bc.i = ab.j
          JOIN edges ac ON ac.year = ab.year AND ac.i = ab.i AND ac.j = bc.j)
    GROUP BY ALL
)
SELECT year, id, contacts, coalesce(n, 0) AS triangles,
       triangles / nullif(contacts * (contacts - 1) / 2, 0) AS clustering
FROM (SELECT year, i AS id, count(*) AS contacts FROM contact_arcs GROUP BY ALL)
LEFT JOIN corners USING (year, id)
