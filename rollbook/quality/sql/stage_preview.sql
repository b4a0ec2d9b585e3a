SELECT * FROM base_nodes QUALIFY row_number() OVER (PARTITION BY year ORDER BY id) <= 5
