SELECT *, weighted_people / sum(weighted_people) OVER (PARTITION BY year, stedgem) AS share
FROM (SELECT year, coalesce(stedgem, -1) AS stedgem, educ_level, count(*) AS records,
             sum(educ_weight) AS weighted_people
      FROM node_panel
      WHERE active AND year - birth_year >= 25 AND educ_level IS NOT NULL AND educ_weight > 0
      GROUP BY ALL)
