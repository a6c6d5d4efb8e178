SELECT trip_id, export_ts, CASE WHEN total_amount <> 0 THEN tip / total_amount END AS tip_ratio FROM cab_trips
