SELECT source_label, target_label, layer, file_year AS year FROM network_ties WHERE layer = 401
