WITH homes AS (
    SELECT year, label, printf('%d%02d01', year, month) AS day, row_no, object_type, object_id
    FROM (SELECT year, unnest(range(1, 13)) AS month FROM study_years)
    JOIN address_spells ON printf('%d%02d01', year, month) BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (PARTITION BY label, day ORDER BY valid_from DESC, row_no DESC) = 1
)
SELECT label, day, row_no AS spell_row_no, object_type, object_id, gemeente_code, buurt_code
FROM homes LEFT JOIN address_areas USING (year, object_type, object_id)
