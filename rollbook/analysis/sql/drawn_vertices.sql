-- Every vertex of every outline and patch, with its place in the shape.
WITH drawn AS (
    SELECT 'area_shapes' AS source_name, row_no, file_year AS year, shape FROM area_shapes
    UNION ALL SELECT 'area_patches', row_no, file_year, shape FROM area_patches
), polygons AS (
    SELECT * EXCLUDE (shape), generate_subscripts(shape, 1)::INT - 1 AS polygon_no,
           unnest(shape) AS part
    FROM drawn
), rings AS (
    SELECT * EXCLUDE (part), generate_subscripts(part, 1)::INT - 1 AS ring_no, unnest(part) AS ring
    FROM polygons
)
SELECT * EXCLUDE (vertex), vertex[1] AS x, vertex[2] AS y
FROM (SELECT * EXCLUDE (ring), generate_subscripts(ring, 1)::INT - 1 AS vertex_no,
             unnest(ring) AS vertex
      FROM rings)
