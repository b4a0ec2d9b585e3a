SELECT row_no, label, object_type, object_id, address_role, is_open, start_date AS first_day,
       CASE WHEN is_open THEN greatest(start_date, DATE '2024-12-31') ELSE end_date END AS last_day
FROM address_spells JOIN validate_address_spells USING (row_no, label)
WHERE status = 'ok'
