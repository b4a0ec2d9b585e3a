SELECT source_name, row_no, year, polygon_no, ring_no, vertex_no, lat, lon
FROM drawn_vertices v
LEFT JOIN points_in_degrees p ON p.x = v.x AND p.y = v.y AND in_domain
