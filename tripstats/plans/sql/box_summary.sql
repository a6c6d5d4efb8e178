WITH sided AS (
  SELECT CASE WHEN dayofweek(trip_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS grp, total_amount AS v FROM t
), q AS (
  SELECT grp, count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM sided GROUP BY grp
), w AS (
  SELECT q.*, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
         max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
  FROM q JOIN sided USING (grp) GROUP BY ALL
)
SELECT w.grp, n, mean, q1, median, q3, whisker_lo, whisker_hi,
       (SELECT count(*) FROM sided s WHERE s.grp = w.grp AND (s.v < whisker_lo OR s.v > whisker_hi)) AS outliers
FROM w
