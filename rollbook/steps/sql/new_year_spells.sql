SELECT year, row_no, label, valid_from, valid_to, object_type, object_id
FROM study_years
JOIN address_spells ON year || '0101' BETWEEN valid_from AND valid_to
