WITH latest AS (
  SELECT * FROM cab_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY export_ts DESC) = 1
), failed AS (
  SELECT pickup_colombo_id, unnest([
      CASE WHEN NOT coalesce(trip_date IS NOT NULL, false) THEN 'trip_date' END,
      CASE WHEN NOT coalesce(pickup_colombo_id BETWEEN 1 AND 15, false) THEN 'pickup_colombo_id' END,
      CASE WHEN NOT coalesce(round_even(dropoff_colombo_id, 0) BETWEEN 0 AND 15, false) THEN 'dropoff_colombo_id' END,
      CASE WHEN NOT coalesce(n_passengers >= 1, false) THEN 'n_passengers' END,
      CASE WHEN NOT coalesce(duration_min >= 1, false) THEN 'duration_min' END,
      CASE WHEN NOT coalesce(tip >= 0, false) THEN 'tip' END,
      CASE WHEN NOT coalesce(total_amount > 0 AND (tip IS NULL OR total_amount >= tip), false) THEN 'total_amount' END
    ]) AS rule
  FROM latest
), per_zone AS (
  SELECT pickup_colombo_id, count(*) AS checked FROM latest GROUP BY pickup_colombo_id
)
SELECT f.pickup_colombo_id, f.rule, count(*) AS failing, any_value(z.checked) AS checked
FROM failed f JOIN per_zone z ON f.pickup_colombo_id IS NOT DISTINCT FROM z.pickup_colombo_id
WHERE f.rule IS NOT NULL
GROUP BY f.pickup_colombo_id, f.rule
