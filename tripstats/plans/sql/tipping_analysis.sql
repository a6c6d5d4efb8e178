WITH z AS (
  SELECT pickup_colombo_id, sum(tip) / sum(total_amount) AS tip_rate, sum(tip) / count(*) AS avg_tip,
         count(*) FILTER (WHERE tip > 0) / count(*) AS tip_probability, count(*) AS trips
  FROM t GROUP BY 1
)
SELECT *,
  CASE WHEN max(tip_rate) OVER () > min(tip_rate) OVER ()
       THEN (tip_rate - min(tip_rate) OVER ()) / (max(tip_rate) OVER () - min(tip_rate) OVER ()) END AS tip_rate_scaled,
  CASE WHEN max(avg_tip) OVER () > min(avg_tip) OVER ()
       THEN (avg_tip - min(avg_tip) OVER ()) / (max(avg_tip) OVER () - min(avg_tip) OVER ()) END AS avg_tip_scaled,
  CASE WHEN max(tip_probability) OVER () > min(tip_probability) OVER ()
       THEN (tip_probability - min(tip_probability) OVER ())
            / (max(tip_probability) OVER () - min(tip_probability) OVER ()) END AS tip_probability_scaled,
  CAST(row_number() OVER (ORDER BY tip_rate DESC, pickup_colombo_id) AS INTEGER) AS rate_rank
FROM z
