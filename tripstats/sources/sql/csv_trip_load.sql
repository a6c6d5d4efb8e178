WITH cleaned AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM trip_csv_lines
), headers AS (
  SELECT file_name, min(line_no) AS header_no, arg_min(text, line_no) AS header FROM cleaned GROUP BY file_name
), data AS (
  SELECT c.file_name, c.line_no,
         list_transform(string_split(c.text, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS fields,
         list_transform(string_split(h.header, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS names
  FROM cleaned c JOIN headers h USING (file_name)
  WHERE c.line_no <> h.header_no AND trim(c.text) <> '' AND c.text <> h.header
), picked AS (
  SELECT file_name, line_no,
         fields[list_position(names, 'Cab_Driver_ID')] AS f_driver, fields[list_position(names, 'Gender')] AS f_gender,
         fields[list_position(names, 'PickUp_Colombo_ID')] AS f_pickup,
         fields[list_position(names, 'DropOff_Colombo_ID')] AS f_dropoff,
         fields[list_position(names, 'N_Passengers')] AS f_passengers, fields[list_position(names, 'Date')] AS f_date,
         fields[list_position(names, 'PickUp_Time')] AS f_shift, fields[list_position(names, 'Duration_Min')] AS f_duration,
         fields[list_position(names, 'Tip')] AS f_tip, fields[list_position(names, 'Total_Amount')] AS f_total
  FROM data WHERE len(fields) = 10
), parsed AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match(f_driver, '[+-]?[0-9]+') THEN TRY_CAST(f_driver AS BIGINT) END AS cab_driver_id,
    nullif(f_gender, '') AS gender,
    CASE WHEN regexp_full_match(f_pickup, '[+-]?[0-9]+') THEN TRY_CAST(f_pickup AS INTEGER) END AS pickup_colombo_id,
    CASE WHEN regexp_full_match(f_dropoff, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f_dropoff AS DOUBLE) END AS dropoff_colombo_id,
    CASE WHEN regexp_full_match(f_passengers, '[+-]?[0-9]+') THEN TRY_CAST(f_passengers AS INTEGER) END AS n_passengers,
    CASE WHEN regexp_full_match(f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_date AS DATE) END AS trip_date,
    nullif(f_shift, '') AS pickup_time,
    CASE WHEN regexp_full_match(f_duration, '[+-]?[0-9]+') THEN TRY_CAST(f_duration AS INTEGER) END AS duration_min,
    CASE WHEN regexp_full_match(f_tip, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f_tip AS DOUBLE) END AS tip,
    CASE WHEN regexp_full_match(f_total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f_total AS DOUBLE) END AS total_amount
  FROM picked
)
SELECT * FROM parsed
WHERE cab_driver_id IS NOT NULL AND pickup_colombo_id IS NOT NULL AND dropoff_colombo_id IS NOT NULL
  AND n_passengers IS NOT NULL AND trip_date IS NOT NULL AND duration_min IS NOT NULL AND tip IS NOT NULL
  AND total_amount IS NOT NULL
