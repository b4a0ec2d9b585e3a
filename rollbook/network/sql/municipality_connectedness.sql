WITH residents AS (
    SELECT year, id, gemeente_code, count(*) OVER (PARTITION BY year, gemeente_code) AS n
    FROM base_nodes JOIN home_locations USING (year, label)
    WHERE active AND gemeente_code IS NOT NULL
)
SELECT c.year, a.gemeente_code AS gemeente_a, b.gemeente_code AS gemeente_b, count(*) AS tied_pairs,
       count(*) / CASE WHEN a.gemeente_code = b.gemeente_code THEN a.n * (a.n - 1) / 2
                       ELSE a.n * b.n END AS connectedness
FROM contact_arcs c
JOIN residents a ON a.year = c.year AND a.id = i
JOIN residents b ON b.year = c.year AND b.id = j
WHERE a.gemeente_code < b.gemeente_code OR a.gemeente_code = b.gemeente_code AND i < j
GROUP BY c.year, a.gemeente_code, b.gemeente_code, a.n, b.n
