SELECT year, label, valid_from, row_no, object_type, object_id, raw_code
FROM new_year_spells LEFT JOIN lookup_cells USING (year, object_type, object_id)
