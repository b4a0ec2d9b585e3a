-- People who are active and housed in a year and the year before, with both addresses.
WITH housed AS (
    SELECT year, label, object_type, object_id
    FROM base_nodes JOIN home_locations USING (year, label)
    WHERE active AND object_type IS NOT NULL AND object_id IS NOT NULL
)
SELECT b.year, b.label, a.object_type AS old_type, a.object_id AS old_id,
       b.object_type AS new_type, b.object_id AS new_id,
       old_type <> new_type OR old_id <> new_id AS moved
FROM housed a JOIN housed b ON b.label = a.label AND b.year = a.year + 1
