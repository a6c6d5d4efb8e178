WITH latest AS (
  SELECT * FROM cab_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY export_ts DESC) = 1
), rows AS (
  SELECT trip_id, pickup_colombo_id, total_amount,
         min(total_amount) OVER (PARTITION BY pickup_colombo_id) AS lowest
  FROM latest WHERE total_amount IS NOT NULL
)
SELECT trip_id, pickup_colombo_id,
       CASE WHEN lowest > 0 THEN ln(total_amount) ELSE total_amount END AS value, lowest > 0 AS logged
FROM rows
