SELECT row_no, label,
       CASE WHEN regexp_full_match(valid_from, '[0-9]{8}') AND valid_from BETWEEN '18' AND '22'
            THEN try_strptime(valid_from, '%Y%m%d')::DATE END AS start_date,
       CASE WHEN regexp_full_match(valid_to, '[0-9]{8}') AND valid_to BETWEEN '18' AND '22'
            THEN try_strptime(valid_to, '%Y%m%d')::DATE END AS end_date,
       coalesce(valid_to IN ('88881231', '99999999'), false) AS is_open,
       CASE WHEN start_date IS NULL THEN 'bad_start'
            WHEN end_date IS NULL AND NOT is_open THEN 'bad_end'
            WHEN end_date < start_date THEN 'reversed'
            WHEN object_type IS NULL OR object_id IS NULL THEN 'no_address'
            ELSE 'ok' END AS status
FROM address_spells
