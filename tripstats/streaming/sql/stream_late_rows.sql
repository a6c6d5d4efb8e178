SELECT trip_date, pickup_colombo_id, count(*) AS late_rows, count(DISTINCT trip_id) AS late_trips,
  count(*) FILTER (export_ts < CAST(trip_date + 8 AS TIMESTAMP)) AS within_7_days,
  count(*) FILTER (export_ts < CAST(trip_date + 15 AS TIMESTAMP)) AS within_14_days,
  count(*) FILTER (export_ts < CAST(trip_date + 31 AS TIMESTAMP)) AS within_30_days,
  max(epoch_us(export_ts) - epoch_us(CAST(trip_date + 1 AS TIMESTAMP))) / 3.6e9 AS max_lag_hours
FROM cab_trips
WHERE export_ts >= CAST(trip_date + 4 AS TIMESTAMP)
GROUP BY trip_date, pickup_colombo_id
