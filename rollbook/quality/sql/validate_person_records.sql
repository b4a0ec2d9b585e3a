SELECT *
FROM (SELECT DISTINCT file_year AS year, label, field, raw_value,
             CASE WHEN trim(raw_value, ' ') = '' THEN 'blank'
                  WHEN NOT regexp_full_match(raw_value, ' *[0-9]+ *') THEN 'not_a_number'
                  WHEN coalesce(try_cast(raw_value AS BIGINT), 99999)
                       > CASE field WHEN 'birth_year' THEN 32767
                                    WHEN 'number_of_parents_from_abroad' THEN 2 ELSE 127 END
                  THEN 'out_of_range' END AS reason
      FROM (UNPIVOT persons
            ON gender, birth_year, migrant_generation, number_of_parents_from_abroad
            INTO NAME field VALUE raw_value))
WHERE reason IS NOT NULL
