SELECT file_year AS year, label, legacy_code,
       repeat('0', greatest(5 - length(legacy_code), 0)) || legacy_code AS course
FROM education_records WHERE legacy_code IS NOT NULL
