WITH latest AS (
  SELECT * FROM cab_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY export_ts DESC) = 1
), checks AS (
  SELECT coalesce(trip_date IS NOT NULL, false) AS trip_date,
         coalesce(pickup_colombo_id BETWEEN 1 AND 15, false) AS pickup_colombo_id,
         coalesce(round_even(dropoff_colombo_id, 0) BETWEEN 0 AND 15, false) AS dropoff_colombo_id,
         coalesce(n_passengers >= 1, false) AS n_passengers,
         coalesce(duration_min >= 1, false) AS duration_min,
         coalesce(tip >= 0, false) AS tip,
         coalesce(total_amount > 0 AND (tip IS NULL OR total_amount >= tip), false) AS total_amount
  FROM latest
), totals AS (
  SELECT count(*) AS checked,
         count(*) FILTER (WHERE trip_date AND pickup_colombo_id AND dropoff_colombo_id AND n_passengers
                                AND duration_min AND tip AND total_amount) AS valid
  FROM checks
), fails AS (
  UNPIVOT (SELECT count(*) FILTER (WHERE NOT trip_date) AS trip_date,
                  count(*) FILTER (WHERE NOT pickup_colombo_id) AS pickup_colombo_id,
                  count(*) FILTER (WHERE NOT dropoff_colombo_id) AS dropoff_colombo_id,
                  count(*) FILTER (WHERE NOT n_passengers) AS n_passengers,
                  count(*) FILTER (WHERE NOT duration_min) AS duration_min,
                  count(*) FILTER (WHERE NOT tip) AS tip,
                  count(*) FILTER (WHERE NOT total_amount) AS total_amount FROM checks)
  ON COLUMNS(*) INTO NAME rule VALUE failing
)
SELECT rule, CAST(failing AS BIGINT) AS failing, CAST(checked AS BIGINT) AS checked, CAST(valid AS BIGINT) AS valid
FROM fails, totals
