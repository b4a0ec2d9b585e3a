WITH marked AS (
    SELECT *, coalesce(first_day > 1 + max(last_day) OVER (
                  PARTITION BY label, object_type, object_id ORDER BY first_day, row_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
    FROM dated_stays
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (
                  PARTITION BY label, object_type, object_id ORDER BY first_day, row_no) AS episode
    FROM marked
)
SELECT label, object_type, object_id, min(first_day) AS first_day, max(last_day) AS last_day,
       (max(last_day) - min(first_day) + 1)::INT AS days, count(*) AS spells,
       bool_or(is_open) AS is_open
FROM numbered
GROUP BY label, object_type, object_id, episode
