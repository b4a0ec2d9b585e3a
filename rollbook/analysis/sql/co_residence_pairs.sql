WITH shared AS (
    SELECT DISTINCT a.label AS label_a, b.label AS label_b,
           greatest(a.first_day, b.first_day) AS since, least(a.last_day, b.last_day) AS until
    FROM dated_stays a JOIN dated_stays b USING (object_type, object_id, address_role)
    WHERE address_role = 'W' AND a.label < b.label AND since <= until
), followed AS (
    SELECT *, max(until) OVER (PARTITION BY label_a, label_b ORDER BY since, until
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS counted_to
    FROM shared
)
SELECT label_a, label_b,
       sum(greatest(until - greatest(since - 1, counted_to), 0))::INT AS shared_days,
       min(since) AS first_day, max(until) AS last_day
FROM followed
GROUP BY ALL
