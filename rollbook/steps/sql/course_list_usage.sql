SELECT code AS course, row_no, maps_to,
       (SELECT count(*) FROM course_records p WHERE p.course = code) AS records
FROM code_lists WHERE list_name = 'course'
QUALIFY row_no > min(row_no) OVER ()
