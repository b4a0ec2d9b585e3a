WITH parental AS (
    SELECT source_label AS label, avg(income) AS parental_income
    FROM (SELECT DISTINCT source_label, target_label FROM network_ties
          WHERE layer = 301 AND source_label <> target_label)
    JOIN known_personal_incomes ON label = target_label AND year = 2011
    GROUP BY source_label
), quintiles AS (
    SELECT 5 * (row_number() OVER (cohort ORDER BY parental_income, label) - 1)
               // count(*) OVER cohort + 1 AS parent_quintile,
           5 * (row_number() OVER (cohort ORDER BY income, label) - 1)
               // count(*) OVER cohort + 1 AS child_quintile
    FROM base_nodes JOIN known_personal_incomes USING (year, label) JOIN parental USING (label)
    WHERE active AND year = 2023 AND birth_year BETWEEN 1970 AND 1995
    WINDOW cohort AS (PARTITION BY birth_year)
)
SELECT *, people / sum(people) OVER (PARTITION BY parent_quintile) AS share
FROM (SELECT parent_quintile::INT AS parent_quintile, child_quintile::INT AS child_quintile,
             count(*) AS people
      FROM quintiles GROUP BY ALL)
