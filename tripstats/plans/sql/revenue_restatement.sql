-- The books of every closing day, made anew from all exports before it, and compared with those of the closing before.
WITH closings AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(export_ts)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(export_ts)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of FROM cab_trips),
latest AS (
  SELECT closings.as_of, cab_trips.* FROM closings JOIN cab_trips ON export_ts < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, trip_id ORDER BY export_ts DESC) = 1),
books AS (
  SELECT as_of, trip_id, CAST(date_trunc('month', trip_date) AS DATE) AS month, total_amount FROM latest
  WHERE trip_date IS NOT NULL AND pickup_colombo_id BETWEEN 1 AND 15 AND round_even(dropoff_colombo_id, 0) BETWEEN 0 AND 15
    AND n_passengers >= 1 AND duration_min >= 1 AND tip >= 0 AND total_amount > 0 AND total_amount >= tip),
sides AS (
  SELECT as_of, month, trip_id, total_amount AS new, NULL AS old FROM books
  UNION ALL
  SELECT CAST(as_of + INTERVAL 1 MONTH AS DATE), month, trip_id, NULL, total_amount FROM books WHERE as_of < (SELECT max(as_of) FROM closings)),
trips AS (SELECT as_of, month, trip_id, max(new) AS new, max(old) AS old FROM sides GROUP BY ALL)
SELECT as_of, month, count(new) AS trips, round(coalesce(sum(new), 0), 2) AS revenue,
       round(coalesce(sum(new) FILTER (old IS NULL), 0), 2) AS added, round(coalesce(sum(new - old), 0), 2) AS corrected,
       round(coalesce(sum(old) FILTER (new IS NULL), 0), 2) AS removed
FROM trips GROUP BY as_of, month
