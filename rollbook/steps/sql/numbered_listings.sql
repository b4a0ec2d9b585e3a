SELECT label, first_year, id FROM first_listings JOIN node_mapping USING (label)
