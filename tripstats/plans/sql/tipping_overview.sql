WITH z AS (
  SELECT sum(tip) / sum(total_amount) AS tip_rate, sum(tip) / count(*) AS avg_tip,
         count(*) FILTER (WHERE tip > 0) / count(*) AS tip_probability
  FROM t GROUP BY pickup_colombo_id
)
SELECT avg(tip_rate) AS mean_tip_rate, avg(avg_tip) AS mean_avg_tip, avg(tip_probability) AS mean_tip_probability,
       count(*) AS zones
FROM z
