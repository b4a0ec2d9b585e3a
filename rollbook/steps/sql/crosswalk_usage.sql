SELECT course, level_code, count(label) AS records
FROM course_levels LEFT JOIN course_records USING (course)
GROUP BY ALL
