SELECT *, addresses / sum(addresses) OVER (PARTITION BY year, from_buurt) AS share,
       row_number() OVER (PARTITION BY year, from_buurt ORDER BY addresses DESC, to_buurt) = 1
           AS is_main
FROM (SELECT b.year, a.buurt_code AS from_buurt, b.buurt_code AS to_buurt, count(*) AS addresses
      FROM address_areas a JOIN address_areas b USING (object_type, object_id)
      WHERE b.year = a.year + 1
      GROUP BY ALL)
