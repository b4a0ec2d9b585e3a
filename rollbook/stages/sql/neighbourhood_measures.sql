WITH polygons AS (
    SELECT *, row_number() OVER () AS polygon_id
    FROM (SELECT DISTINCT year, buurt_code, unnest(shape) AS polygon FROM domestic_shapes)
), rings AS (
    SELECT year, buurt_code, polygon_id, generate_subscripts(polygon, 1) AS ring_no,
           unnest(polygon) AS ring
    FROM polygons
), sides AS (
    SELECT year, buurt_code, polygon_id, ring_no, unnest(ring) AS p,
           unnest(ring[2:] || ring[1:1]) AS q
    FROM rings
), ring_sums AS (
    SELECT year, buurt_code, CASE WHEN ring_no = 1 THEN 1 ELSE -1 END AS role,
           sum(p[1] * q[2] - q[1] * p[2]) / 2 AS area,
           sum((p[1] + q[1]) * (p[1] * q[2] - q[1] * p[2])) / 6 AS moment_x,
           sum((p[2] + q[2]) * (p[1] * q[2] - q[1] * p[2])) / 6 AS moment_y
    FROM sides GROUP BY year, buurt_code, polygon_id, ring_no
), measures AS (
    SELECT year, buurt_code, sum(role * abs(area)) AS area_m2,
           sum(role * sign(area) * moment_x) / nullif(area_m2, 0) AS centroid_x,
           sum(role * sign(area) * moment_y) / nullif(area_m2, 0) AS centroid_y
    FROM ring_sums GROUP BY year, buurt_code HAVING area_m2 > 0
), named AS (
    SELECT year, buurt_code, arg_min(buurt_name, row_no) AS buurt_name
    FROM domestic_shapes WHERE buurt_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM named LEFT JOIN measures USING (year, buurt_code)
