WITH labels(check_name, label) AS (
    SELECT 'address_spells.label', label FROM address_spells
    UNION ALL SELECT 'deaths.label', label FROM deaths
    UNION ALL SELECT 'parent_links.label', label FROM parent_links
    UNION ALL SELECT 'network_ties.source_label', source_label FROM network_ties
    UNION ALL SELECT 'network_ties.target_label', target_label FROM network_ties
    UNION ALL SELECT 'household_incomes.label_hkw', label_hkw FROM household_incomes
    UNION ALL SELECT 'personal_incomes.label', label FROM personal_incomes
    UNION ALL SELECT 'education_records.label', label FROM education_records
), uses(check_name, key, found) AS (
    SELECT check_name, label::TEXT, id IS NOT NULL FROM labels LEFT JOIN node_mapping USING (label)
    UNION ALL
    SELECT 'address_spells.address', length(object_type) || ':' || object_type || object_id,
           EXISTS (SELECT 1 FROM object_areas a
                   WHERE a.object_type = s.object_type AND a.object_id = s.object_id)
    FROM address_spells s
), checks(check_name) AS (
    VALUES ('address_spells.label'), ('deaths.label'), ('parent_links.label'),
           ('network_ties.source_label'), ('network_ties.target_label'),
           ('household_incomes.label_hkw'), ('personal_incomes.label'),
           ('education_records.label'), ('address_spells.address')
)
SELECT check_name, count(found) AS total_rows, count(found) - count(key) AS null_rows,
       count(key) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM checks LEFT JOIN uses USING (check_name)
GROUP BY check_name
