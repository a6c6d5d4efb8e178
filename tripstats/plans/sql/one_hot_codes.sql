WITH sizes AS (
  UNPIVOT (SELECT max(pickup_colombo_id) AS pickup_colombo_id, max(dropoff_colombo_id) AS dropoff_colombo_id,
                  max(n_passengers) AS n_passengers, max(day_number) AS day_number FROM pk WHERE is_train)
  ON COLUMNS(*) INTO NAME column_name VALUE size
), long AS (
  UNPIVOT (SELECT trip_id, pickup_colombo_id, dropoff_colombo_id, n_passengers, day_number FROM pk)
  ON pickup_colombo_id, dropoff_colombo_id, n_passengers, day_number INTO NAME column_name VALUE v
)
SELECT trip_id, column_name, CAST(size AS INTEGER) AS size,
       CAST(CASE WHEN v >= 0 AND v < size THEN v END AS INTEGER) AS slot, coalesce(v > size, false) AS out_of_range
FROM long JOIN sizes USING (column_name)
