-- A peak begins on a day on which someone arrives.
WITH occupancy AS (
    SELECT object_type, object_id, day, count(*) AS present
    FROM (SELECT DISTINCT object_type, object_id, first_day AS day FROM residence_episodes)
    JOIN residence_episodes USING (object_type, object_id)
    WHERE day BETWEEN first_day AND last_day
    GROUP BY object_type, object_id, day
    QUALIFY row_number() OVER (PARTITION BY object_type, object_id ORDER BY count(*) DESC, day) = 1
)
SELECT object_type, object_id, count(DISTINCT label) AS people, sum(days)::BIGINT AS person_days,
       present AS peak_people, day AS peak_date
FROM residence_episodes JOIN occupancy USING (object_type, object_id)
GROUP BY ALL
