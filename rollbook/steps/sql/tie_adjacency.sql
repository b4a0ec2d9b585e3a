SELECT year, i, j FROM encoded_ties UNION SELECT year, j, i FROM encoded_ties
