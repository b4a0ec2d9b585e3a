WITH known AS (
    SELECT year, label, min(recorded_on) AS known_on
    FROM base_nodes JOIN address_spells USING (label)
    WHERE active AND (year - 1) || '1231' BETWEEN valid_from AND valid_to
    GROUP BY ALL
)
SELECT year, count(label) AS active_people,
       count(*) FILTER (known_on < make_date(year, 1, 1)) AS known_in_time,
       count(*) FILTER (year(known_on) = year) AS known_within_a_year,
       count(*) FILTER (known_on > make_date(year, 12, 31)) AS known_later,
       greatest(max(known_on - make_date(year - 1, 12, 31)), 0)::INT AS max_delay_days
FROM study_years LEFT JOIN known USING (year)
GROUP BY year
