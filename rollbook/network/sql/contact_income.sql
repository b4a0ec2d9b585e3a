WITH people AS (
    SELECT year, label, id, household, household_income_percentile AS p
    FROM active_members JOIN income_nodes USING (year, label)
), counted AS (
    SELECT c.year, c.i AS id, other.p AS theirs
    FROM contact_arcs c
    JOIN people own ON own.year = c.year AND own.id = c.i
    JOIN people other ON other.year = c.year AND other.id = c.j
    WHERE own.household <> other.household
)
SELECT year, label, p AS own_percentile, count(theirs) AS contacts, avg(theirs) AS mean_percentile,
       avg((theirs > 50)::INT) AS upper_half_share
FROM people LEFT JOIN counted USING (year, id)
GROUP BY ALL
