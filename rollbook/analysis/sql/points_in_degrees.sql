-- Every vertex and centroid in WGS 84, by spherical trigonometry and by iterating both latitudes.
WITH grid AS (
    SELECT *, 6377397.155::DOUBLE AS a, (2 - 1 / 299.1528128) / 299.1528128 AS e2, sqrt(e2) AS e,
           radians(52.15616055556) AS lat0, sqrt(1 + e2 * cos(lat0)^4 / (1 - e2)) AS n,
           asin(sin(lat0) / n) AS chi0, atan2(x - 155000, y - 463000) AS bearing,
           2 * atan(sqrt((x - 155000)^2 + (y - 463000)^2) * (1 - e2 * sin(lat0)^2)
                    / (2 * 0.9999079 * a * sqrt(1 - e2))) AS arc
    FROM (SELECT x, y FROM drawn_vertices
          UNION SELECT centroid_x, centroid_y FROM neighbourhood_measures)
), sphere AS (
    SELECT *, asin(sin(chi0) * cos(arc) + cos(chi0) * sin(arc) * cos(bearing)) AS chi,
           radians(5.38763888889) + asin(sin(arc) * sin(bearing) / cos(chi)) / n AS lam,
           (atanh(sin(chi)) - atanh(sin(chi0))) / n + atanh(sin(lat0)) - e * atanh(e * sin(lat0))
               AS psi
    FROM grid
), bessel AS (
    SELECT *, list_reduce([chi, 0, 0, 0, 0, 0, 0],
                          lambda guess, _: atan(sinh(psi + e * atanh(e * sin(guess))))) AS phi
    FROM sphere
), geocentric AS (
    SELECT x, y, (1 + 4.0725e-6) * a / sqrt(1 - e2 * sin(phi)^2) AS nu,
           nu * cos(phi) * cos(lam) AS u, nu * cos(phi) * sin(lam) AS v,
           nu * (1 - e2) * sin(phi) AS w,
           565.4171 + u + 9.1019e-6 * v + 1.6677e-6 * w AS gx,
           50.3319 - 9.1019e-6 * u + v + 1.9342e-6 * w AS gy,
           465.5524 - 1.6677e-6 * u - 1.9342e-6 * v + w AS gz,
           (2 - 1 / 298.257223563) / 298.257223563 AS f2
    FROM bessel
)
SELECT x, y, x BETWEEN -7000 AND 300000 AND y BETWEEN 289000 AND 629000 AS in_domain,
       degrees(list_reduce(
           [0.9::DOUBLE, 0, 0, 0, 0, 0, 0],
           lambda guess, _: atan2(gz + f2 * 6378137 * sin(guess) / sqrt(1 - f2 * sin(guess)^2),
                                  sqrt(gx^2 + gy^2)))) AS lat,
       degrees(atan2(gy, gx)) AS lon
FROM geocentric
