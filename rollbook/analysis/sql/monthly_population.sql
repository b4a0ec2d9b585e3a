WITH snapshots AS (
    SELECT day::DATE AS snapshot_date, strftime(day, '%Y%m%d') AS ymd
    FROM range(DATE '2009-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS days(day)
), homes AS (
    SELECT snapshot_date, year(snapshot_date) AS year, object_type, object_id
    FROM snapshots JOIN address_spells s ON ymd BETWEEN valid_from AND valid_to
    WHERE NOT EXISTS (SELECT 1 FROM deaths d WHERE d.label = s.label AND death_date <= ymd)
    QUALIFY row_number() OVER (PARTITION BY ymd, label ORDER BY valid_from DESC, row_no DESC) = 1
)
SELECT snapshot_date, coalesce(gemeente_code, 'unknown') AS gemeente_code, count(*) AS people
FROM homes LEFT JOIN address_areas USING (year, object_type, object_id)
GROUP BY ALL
