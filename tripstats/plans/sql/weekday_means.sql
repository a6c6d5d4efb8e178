WITH per_day AS (
  SELECT dayname(trip_date) AS day_of_week, count(*) AS trips, avg(total_amount) AS mean_amount FROM t GROUP BY 1
)
SELECT *, CAST(row_number() OVER (ORDER BY mean_amount DESC, day_of_week) AS INTEGER) AS rank FROM per_day
