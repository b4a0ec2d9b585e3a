SELECT year, i, j, bit_or(layer_bit) AS layer_mask, count(*)::INT AS layers,
       list_sort(list_distinct(list(layer_group))) AS layer_groups
FROM layered_network
GROUP BY year, i, j
