SELECT year, source_code,
       CASE WHEN NOT kept THEN 'dropped' WHEN educ_level IS NULL THEN 'no_level'
            ELSE 'recoded' END AS outcome,
       educ_level, count(*) AS records, coalesce(sum(educ_weight), 0) AS total_weight
FROM recoded_education
GROUP BY ALL
