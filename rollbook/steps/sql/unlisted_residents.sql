SELECT year, label FROM registered_people ANTI JOIN node_mapping USING (label) WHERE NOT dead
