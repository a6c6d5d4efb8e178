SELECT 'duration_min' AS x, 'total_amount' AS y, count(*) AS pairs,
       CASE WHEN stddev_samp(duration_min) > 0 AND stddev_samp(total_amount) > 0
            THEN covar_samp(duration_min, total_amount) / (stddev_samp(duration_min) * stddev_samp(total_amount)) END AS r
FROM t
UNION ALL
SELECT 'n_passengers', 'total_amount', count(*),
       CASE WHEN stddev_samp(n_passengers) > 0 AND stddev_samp(total_amount) > 0
            THEN covar_samp(n_passengers, total_amount) / (stddev_samp(n_passengers) * stddev_samp(total_amount)) END
FROM t
