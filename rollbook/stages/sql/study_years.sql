SELECT year::INT AS year FROM range(2009, 2024) AS years(year)
