SELECT * FROM parent_links WHERE id_source = 'R'
