SELECT year, column_name, count(is_active) AS total_rows,
       count(*) FILTER (is_active) AS active_rows,
       count(*) FILTER (filled) AS filled_rows,
       count(*) FILTER (filled AND is_active) AS filled_active_rows
FROM (UNPIVOT (SELECT year, active AS is_active, COLUMNS(* EXCLUDE (year)) IS NOT NULL
               FROM (SELECT * FROM study_years LEFT JOIN node_panel USING (year)))
      ON COLUMNS(* EXCLUDE (year, is_active)) INTO NAME column_name VALUE filled)
GROUP BY year, column_name
