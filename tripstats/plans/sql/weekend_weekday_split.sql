SELECT trip_id, export_ts, CASE WHEN dayofweek(trip_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS side,
       total_amount
FROM cab_trips WHERE trip_date IS NOT NULL
