WITH homes AS (
    SELECT d.label, death_date,
           CASE WHEN row_no IS NULL THEN 'none' WHEN valid_to >= death_date THEN 'covering'
                ELSE 'earlier' END AS status,
           row_no AS spell_row_no, object_type, object_id
    FROM (SELECT DISTINCT label, death_date FROM deaths WHERE death_date IS NOT NULL) d
    LEFT JOIN address_spells s
        ON s.label = d.label AND (death_date BETWEEN valid_from AND valid_to
                                  OR valid_from < death_date AND valid_to < death_date)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY d.label, death_date
        ORDER BY status, IF(status = 'covering', valid_from, valid_to) DESC, row_no DESC)
)
SELECT h.*, gemeente_code, buurt_code
FROM homes h
LEFT JOIN address_areas a
    ON a.year::TEXT = left(death_date, 4) AND a.object_type = h.object_type
    AND a.object_id = h.object_id
