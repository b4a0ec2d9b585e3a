SELECT row_no, valid_from, try_cast(regexp_extract(valid_from, '^[0-9]{4}') AS SMALLINT)
           AS start_year
FROM address_spells
