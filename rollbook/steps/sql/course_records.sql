SELECT repeat('0', 5 - length(source_code)) || source_code AS course, label
FROM education_source_codes WHERE year <= 2012
