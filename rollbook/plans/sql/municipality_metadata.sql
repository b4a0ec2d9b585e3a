SELECT * EXCLUDE (row_no)
FROM (SELECT year, row_no,
             printf('GM%04d', max(number) FILTER (variable = 'gemeente_code')) AS gemeente_code,
             max(number) FILTER (variable = 'landsdeel') AS landsdeel,
             max(number) FILTER (variable = 'provincie') AS provincie,
             max(number) FILTER (variable = 'coropgebied') AS coropgebied,
             max(number) FILTER (variable = 'stedgem') AS stedgem
      FROM sheet_values GROUP BY year, row_no)
QUALIFY row_no = max(row_no) OVER (PARTITION BY year, gemeente_code)
