SELECT year, label, count(*) OVER (PARTITION BY year, label) AS covering_spells,
       object_type, object_id, household_change_year, gemeente_code, wijk_code, buurt_code
FROM located_spells
QUALIFY row_number() OVER (PARTITION BY year, label ORDER BY valid_from DESC, row_no DESC) = 1
