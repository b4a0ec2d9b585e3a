SELECT year, gemeente_code, row_no, count(object_id) AS addresses
FROM (SELECT year, row_no, printf('GM%04d', number) AS gemeente_code
      FROM sheet_values WHERE variable = 'gemeente_code')
LEFT JOIN address_areas USING (year, gemeente_code)
GROUP BY ALL
