SELECT pickup_colombo_id, count(*) AS trips, sum(tip) / sum(total_amount) AS tip_rate, sum(tip) / count(*) AS avg_tip,
       count(*) FILTER (WHERE tip > 0) / count(*) AS tip_probability
FROM t GROUP BY pickup_colombo_id
