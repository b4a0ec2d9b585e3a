WITH courses AS (
    SELECT code, maps_to FROM code_lists
    WHERE list_name = 'course'
      AND row_no > (SELECT min(row_no) FROM code_lists WHERE list_name = 'course')
    QUALIFY row_no = max(row_no) OVER (PARTITION BY code)
), classes AS (
    SELECT code, maps_to FROM code_lists WHERE list_name = 'course_class'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY code)
)
SELECT courses.code AS course, classes.maps_to AS level_code
FROM courses LEFT JOIN classes ON classes.code = courses.maps_to
WHERE courses.code IS NOT NULL
