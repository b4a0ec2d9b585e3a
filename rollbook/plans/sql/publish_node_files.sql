SELECT year, 'nodes_start_2009_end_2023_year_' || year || '.csv.gz' AS file_name,
       id + 1 AS record_no, IF(year < 2011, 24, 29) AS field_count, filled_fields,
       label, id, active, household_income, educ_level, buurt_code
FROM node_panel
JOIN (SELECT year, id, count(*) FILTER (cell <> '')::INT + 1 AS filled_fields
      FROM (UNPIVOT (SELECT year, id, COLUMNS(* EXCLUDE (year, id))::TEXT FROM node_panel)
            ON COLUMNS(* EXCLUDE (year, id)) INTO NAME heading VALUE cell)
      GROUP BY year, id) USING (year, id)
