SELECT trip_id, cab_driver_id,
       CAST(gender IS NOT DISTINCT FROM 'M' AS INTEGER) AS is_male,
       CAST(pickup_time IS NOT DISTINCT FROM 'Day' AS INTEGER) AS is_day,
       CAST(pickup_colombo_id AS VARCHAR) AS pickup_zone, CAST(dropoff_colombo_id AS VARCHAR) AS dropoff_zone,
       n_passengers, trip_date, dayname(trip_date) AS day_of_week,
       CAST(dayofweek(trip_date) IN (0, 6) AS INTEGER) AS is_weekend,
       duration_min, tip, total_amount
FROM t
