SELECT pickup_colombo_id, round_even(avg(CASE WHEN total_amount <> 0 THEN tip / total_amount END), 2) AS mean_tip_ratio,
       round_even(avg(tip), 2) AS avg_tip, count(*) FILTER (WHERE tip > 0) / count(*) AS tip_probability,
       count(*) AS trips
FROM t GROUP BY 1
