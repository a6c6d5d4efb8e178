WITH tagged AS (
  SELECT 'gender' AS grouping, CASE WHEN gender IS NOT DISTINCT FROM 'M' THEN 'M' ELSE 'other' END AS grp,
         total_amount AS v, 30 AS bins FROM t
  UNION ALL
  SELECT 'weekend', CASE WHEN dayofweek(trip_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END, total_amount, 25 FROM t
), stats AS (
  SELECT grouping, grp, any_value(bins) AS bins, count(*) AS n, avg(v) AS mean,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM tagged GROUP BY grouping, grp
), guessed AS (
  SELECT x.grouping, x.grp, x.v, s.bins, s.lo, (s.hi - s.lo) / s.bins AS w,
         least(greatest(floor((x.v - s.lo) / ((s.hi - s.lo) / s.bins)), 0), s.bins - 1) AS g
  FROM tagged x JOIN stats s USING (grouping, grp)
), binned AS (
  SELECT grouping, grp,
         CASE WHEN v < lo + g * w THEN g - 1
              WHEN v >= lo + (g + 1) * w AND g < bins - 1 THEN g + 1 ELSE g END AS bin
  FROM guessed
), counts AS (SELECT grouping, grp, bin, count(*) AS count FROM binned GROUP BY ALL)
SELECT s.grouping, s.grp, CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * (s.hi - s.lo) / s.bins AS edge_lo,
       CASE WHEN b.bin = s.bins - 1 THEN s.hi ELSE s.lo + (b.bin + 1) * (s.hi - s.lo) / s.bins END AS edge_hi,
       coalesce(c.count, 0) AS count, s.n, s.mean
FROM stats s CROSS JOIN LATERAL (SELECT unnest(range(s.bins)) AS bin) b
LEFT JOIN counts c ON c.grouping = s.grouping AND c.grp = s.grp AND c.bin = b.bin
