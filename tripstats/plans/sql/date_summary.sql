SELECT min(trip_date) AS earliest_date, max(trip_date) AS latest_date,
       count(DISTINCT trip_date) AS distinct_dates, count(trip_date) AS dated_rows
FROM cab_trips
