WITH s AS (
  SELECT CASE WHEN min(duration_min) = max(duration_min) THEN min(duration_min) - 0.5 ELSE min(duration_min) END AS xlo,
         CASE WHEN min(duration_min) = max(duration_min) THEN max(duration_min) + 0.5 ELSE max(duration_min) END AS xhi,
         CASE WHEN min(total_amount) = max(total_amount) THEN min(total_amount) - 0.5 ELSE min(total_amount) END AS ylo,
         CASE WHEN min(total_amount) = max(total_amount) THEN max(total_amount) + 0.5 ELSE max(total_amount) END AS yhi
  FROM t
), g AS (
  SELECT CAST(duration_min AS DOUBLE) AS x, total_amount AS y, xlo, xhi, ylo, yhi, (xhi - xlo) / 40 AS wx, (yhi - ylo) / 40 AS wy,
         least(greatest(floor((duration_min - xlo) / ((xhi - xlo) / 40)), 0), 39) AS gx,
         least(greatest(floor((total_amount - ylo) / ((yhi - ylo) / 40)), 0), 39) AS gy
  FROM t, s
), b AS (
  SELECT xlo, ylo, xhi, yhi,
         CASE WHEN x < xlo + gx * wx THEN gx - 1 WHEN x >= xlo + (gx + 1) * wx AND gx < 39 THEN gx + 1 ELSE gx END AS x_bin,
         CASE WHEN y < ylo + gy * wy THEN gy - 1 WHEN y >= ylo + (gy + 1) * wy AND gy < 39 THEN gy + 1 ELSE gy END AS y_bin
  FROM g
)
SELECT CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, any_value(xlo) + x_bin * (any_value(xhi) - any_value(xlo)) / 40 AS x_lo,
       any_value(ylo) + y_bin * (any_value(yhi) - any_value(ylo)) / 40 AS y_lo, count(*) AS count
FROM b GROUP BY x_bin, y_bin
