SELECT year, object_type, object_id, nullif(raw_code, 'NA') AS code FROM lookup_cells
