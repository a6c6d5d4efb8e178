WITH long AS (
  SELECT route_rank, pickup_colombo_id, dropoff_colombo_id, route_label, 'mean_amount' AS metric, mean_amount AS value FROM top
  UNION ALL SELECT route_rank, pickup_colombo_id, dropoff_colombo_id, route_label, 'mean_duration', mean_duration FROM top
  UNION ALL SELECT route_rank, pickup_colombo_id, dropoff_colombo_id, route_label, 'mean_tip', mean_tip FROM top
)
SELECT metric, route_rank, pickup_colombo_id, dropoff_colombo_id, route_label, value
FROM long QUALIFY row_number() OVER (PARTITION BY metric ORDER BY value DESC, route_rank) = 1
