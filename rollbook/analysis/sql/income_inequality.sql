WITH incomes AS (
    SELECT year, unnest(['country', gemeente_code]) AS area_code, household_income AS income
    FROM income_nodes LEFT JOIN home_locations USING (year, label)
    WHERE household_income > 0
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY year, area_code) AS n,
           count(*) OVER poorer AS below, coalesce(sum(income) OVER poorer, 0) AS income_below
    FROM incomes WHERE area_code IS NOT NULL
    WINDOW poorer AS (PARTITION BY year, area_code ORDER BY income
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT year, area_code, n AS people, avg(income) AS mean_income, median(income) AS median_income,
       2 * sum(below * income - income_below) / (2 * n * n * mean_income) AS gini,
       sum(income) FILTER (n - below <= ceil(n / 10)) / sum(income) AS top_tenth_share
FROM placed
GROUP BY year, area_code, n
