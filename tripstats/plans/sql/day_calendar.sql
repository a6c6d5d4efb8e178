SELECT trip_id, export_ts, trip_date, dayname(trip_date) AS day_of_week,
       CAST(dayofweek(trip_date) + 1 AS INTEGER) AS day_number,
       CAST(coalesce(dayofweek(trip_date) IN (0, 6), false) AS INTEGER) AS is_weekend
FROM cab_trips
