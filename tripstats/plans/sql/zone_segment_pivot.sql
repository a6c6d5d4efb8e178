SELECT pickup_colombo_id,
       avg(total_amount) FILTER (WHERE segment = 'Overall') AS overall,
       avg(total_amount) FILTER (WHERE segment = 'Male Day') AS male_day,
       avg(total_amount) FILTER (WHERE segment = 'Male Night') AS male_night,
       avg(total_amount) FILTER (WHERE segment = 'Female Day') AS female_day,
       avg(total_amount) FILTER (WHERE segment = 'Female Night') AS female_night
FROM s GROUP BY pickup_colombo_id
