SELECT DISTINCT substr(heading, 3)::INT AS year, object_type, object_id, raw_code
FROM object_areas UNPIVOT INCLUDE NULLS (raw_code FOR heading IN (COLUMNS('^bc')))
