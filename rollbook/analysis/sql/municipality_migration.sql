SELECT *, movers / sum(movers) OVER (PARTITION BY year, from_gemeente) AS share_of_origin
FROM (SELECT m.year, coalesce(a.gemeente_code, 'unknown') AS from_gemeente,
             coalesce(b.gemeente_code, 'unknown') AS to_gemeente, count(*) AS movers
      FROM address_pairs m
      LEFT JOIN address_areas a
          ON a.year = 2023 AND a.object_type = old_type AND a.object_id = old_id
      LEFT JOIN address_areas b
          ON b.year = 2023 AND b.object_type = new_type AND b.object_id = new_id
      WHERE moved
      GROUP BY ALL)
