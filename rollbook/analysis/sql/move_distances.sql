SELECT m.year, label, a.buurt_code AS from_buurt, b.buurt_code AS to_buurt,
       sqrt((p.buurt_centroid_x - q.buurt_centroid_x)^2
            + (p.buurt_centroid_y - q.buurt_centroid_y)^2) AS distance_m,
       p.buurt_eff_r + q.buurt_eff_r AS margin_m
FROM address_pairs m
LEFT JOIN address_areas a ON a.year = m.year AND a.object_type = old_type AND a.object_id = old_id
LEFT JOIN address_areas b ON b.year = m.year AND b.object_type = new_type AND b.object_id = new_id
LEFT JOIN neighbourhood_metadata p ON p.year = m.year AND p.buurt_code = a.buurt_code
LEFT JOIN neighbourhood_metadata q ON q.year = m.year AND q.buurt_code = b.buurt_code
WHERE moved
