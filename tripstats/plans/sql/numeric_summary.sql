WITH long AS (
  UNPIVOT (SELECT CAST(n_passengers AS DOUBLE) AS n_passengers, CAST(duration_min AS DOUBLE) AS duration_min,
                  tip, total_amount FROM t)
  ON n_passengers, duration_min, tip, total_amount INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_disc(value, 0.25) AS q25, quantile_disc(value, 0.5) AS q50, quantile_disc(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY column_name
