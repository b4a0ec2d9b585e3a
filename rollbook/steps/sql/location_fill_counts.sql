SELECT year, column_name, count(*) AS total_rows, count(*) FILTER (filled) AS filled_rows
FROM (UNPIVOT (SELECT year, COLUMNS(* EXCLUDE (year)) IS NOT NULL FROM location_nodes)
      ON COLUMNS(* EXCLUDE (year)) INTO NAME column_name VALUE filled)
GROUP BY year, column_name
