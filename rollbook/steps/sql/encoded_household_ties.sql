SELECT year, i, j FROM encoded_ties WHERE layer = 401
