WITH ends AS (
  SELECT 'pickup' AS endpoint, pickup_colombo_id AS zone, route_rank FROM top
  UNION ALL SELECT 'dropoff', dropoff_colombo_id, route_rank FROM top
), counted AS (
  SELECT endpoint, zone, count(*) AS routes, min(route_rank) AS first_rank FROM ends GROUP BY 1, 2
)
SELECT endpoint, zone, routes FROM counted
QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY routes DESC, first_rank) = 1
