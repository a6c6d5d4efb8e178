WITH lagged AS (
  SELECT trip_date, trip_id,
         date_diff('microsecond', CAST(trip_date + 1 AS TIMESTAMP), export_ts) / 3.6e9 AS lag
  FROM cab_trips
)
SELECT trip_date, count(*) AS n_rows, count(*) FILTER (WHERE lag > 72) AS late_rows, max(lag) AS max_lag_hours,
       count(DISTINCT trip_id) AS distinct_trips
FROM lagged GROUP BY trip_date
