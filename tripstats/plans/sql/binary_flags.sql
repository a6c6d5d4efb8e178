SELECT trip_id, export_ts,
       CAST(gender IS NOT DISTINCT FROM 'M' AS INTEGER) AS is_male,
       CAST(pickup_time IS NOT DISTINCT FROM 'Day' AS INTEGER) AS is_day
FROM cab_trips
