WITH polygons AS (
    SELECT row_no, generate_subscripts(shape, 1) - 1 AS polygon_no, unnest(shape) AS polygon
    FROM area_shapes
), rings AS (
    SELECT row_no, polygon_no, generate_subscripts(polygon, 1) - 1 AS ring_no, unnest(polygon)
           AS ring
    FROM polygons
), vertices AS (
    SELECT *, lag(q) OVER (PARTITION BY row_no, polygon_no, ring_no ORDER BY place) AS p
    FROM (SELECT row_no, polygon_no, ring_no, generate_subscripts(ring || ring[1:1], 1) AS place,
                 unnest(ring || ring[1:1]) AS q
          FROM rings)
), measured AS (
    SELECT row_no, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
           list(q[1] ORDER BY place) AS xs, list(q[2] ORDER BY place) AS ys,
           sum(p[1] * q[2] - q[1] * p[2]) / 2 AS area
    FROM vertices WHERE q IS DISTINCT FROM p
    GROUP BY ALL HAVING area <> 0
)
SELECT row_no, polygon_no, ring_no, (area > 0) <> (ring_no = 0) AS was_reversed,
       CASE WHEN was_reversed THEN list_reverse(xs) ELSE xs END AS xs,
       CASE WHEN was_reversed THEN list_reverse(ys) ELSE ys END AS ys, abs(area) AS area_m2
FROM measured
QUALIFY min(ring_no) OVER (PARTITION BY row_no, polygon_no) = 0
