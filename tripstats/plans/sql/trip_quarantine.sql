WITH latest AS (
  SELECT * FROM cab_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY export_ts DESC) = 1
), checked AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(trip_date IS NOT NULL, false) THEN 'trip_date' END,
      CASE WHEN NOT coalesce(pickup_colombo_id BETWEEN 1 AND 15, false) THEN 'pickup_colombo_id' END,
      CASE WHEN NOT coalesce(round_even(dropoff_colombo_id, 0) BETWEEN 0 AND 15, false) THEN 'dropoff_colombo_id' END,
      CASE WHEN NOT coalesce(n_passengers >= 1, false) THEN 'n_passengers' END,
      CASE WHEN NOT coalesce(duration_min >= 1, false) THEN 'duration_min' END,
      CASE WHEN NOT coalesce(tip >= 0, false) THEN 'tip' END,
      CASE WHEN NOT coalesce(total_amount > 0 AND (tip IS NULL OR total_amount >= tip), false) THEN 'total_amount' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM latest
)
SELECT trip_id, cab_driver_id, gender, pickup_colombo_id, dropoff_colombo_id, n_passengers, trip_date, pickup_time,
       duration_min, tip, total_amount, export_ts, array_to_string(failed, ',') AS reason
FROM checked WHERE len(failed) > 0
