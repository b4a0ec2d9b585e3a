SELECT *, people / sum(people) OVER (PARTITION BY year, from_level) AS share,
       year IN (2013, 2019) AS era_break
FROM (SELECT b.year, coalesce(a.educ_level, 'none') AS from_level,
             coalesce(b.educ_level, 'none') AS to_level, count(*) AS people
      FROM education_nodes a JOIN education_nodes b ON b.label = a.label AND b.year = a.year + 1
      GROUP BY ALL)
