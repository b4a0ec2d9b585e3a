SELECT a.year, a.household, b.household AS next_household, count(*) AS people,
       CASE [count(*) OVER (PARTITION BY a.year, a.household) > 1,
             count(*) OVER (PARTITION BY a.year, b.household) > 1]
            WHEN [false, false] THEN 'continued' WHEN [true, false] THEN 'split'
            WHEN [false, true] THEN 'merge' ELSE 'reshuffle' END AS kind
FROM active_members a JOIN active_members b ON b.id = a.id AND b.year = a.year + 1
GROUP BY a.year, a.household, b.household
