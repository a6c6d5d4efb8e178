WITH m AS (
  SELECT cab_driver_id, CAST(date_trunc('month', trip_date) AS DATE) AS month, count(*) AS trips, sum(total_amount) AS revenue,
         sum(tip) AS tips, sum(total_amount) / (sum(duration_min) / 60.0) AS hourly_revenue
  FROM t GROUP BY ALL
), z AS (
  SELECT cab_driver_id, CAST(date_trunc('month', trip_date) AS DATE) AS month, pickup_colombo_id AS top_zone
  FROM t GROUP BY cab_driver_id, CAST(date_trunc('month', trip_date) AS DATE), pickup_colombo_id
  QUALIFY row_number() OVER (PARTITION BY cab_driver_id, CAST(date_trunc('month', trip_date) AS DATE) ORDER BY count(*) DESC, pickup_colombo_id) = 1
)
SELECT m.*, z.top_zone, p.revenue AS previous_revenue
FROM m JOIN z USING (cab_driver_id, month)
LEFT JOIN m p ON p.cab_driver_id = m.cab_driver_id AND p.month + INTERVAL 1 MONTH = m.month
