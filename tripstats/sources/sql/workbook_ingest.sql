WITH data AS (
  SELECT workbook, row_index, cells FROM sheet_rows
  WHERE sheet_name = 'Sheet 1 - Cab Trips' AND row_index >= 3
    AND len(list_filter(cells[1:10], lambda c: c IS NOT NULL AND trim(c) <> '')) > 0
), parsed AS (
  SELECT workbook, row_index,
    CASE WHEN regexp_full_match(cells[1], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(TRY_CAST(cells[1] AS DECIMAL(38, 1)) AS BIGINT) END AS cab_driver_id,
    cells[2] AS gender,
    CASE WHEN regexp_full_match(cells[3], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(TRY_CAST(cells[3] AS DECIMAL(38, 1)) AS INTEGER) END AS pickup_colombo_id,
    CASE WHEN regexp_full_match(cells[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(round_even(TRY_CAST(cells[4] AS DOUBLE), 0) AS INTEGER) END AS dropoff_colombo_id,
    CASE WHEN regexp_full_match(cells[5], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(TRY_CAST(cells[5] AS DECIMAL(38, 1)) AS INTEGER) END AS n_passengers,
    CASE WHEN regexp_full_match(cells[6], '[+-]?[0-9]+(\.0+)?') THEN DATE '1899-12-30' + TRY_CAST(TRY_CAST(cells[6] AS DECIMAL(38, 1)) AS INTEGER)
         WHEN regexp_full_match(cells[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(cells[6] AS DATE) END AS trip_date,
    cells[7] AS pickup_time,
    CASE WHEN regexp_full_match(cells[8], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(TRY_CAST(cells[8] AS DECIMAL(38, 1)) AS INTEGER) END AS duration_min,
    CASE WHEN regexp_full_match(cells[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(cells[9] AS DOUBLE) END AS tip,
    CASE WHEN regexp_full_match(cells[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(cells[10] AS DOUBLE) END AS total_amount
  FROM data
)
SELECT * FROM parsed
WHERE cab_driver_id IS NOT NULL AND pickup_colombo_id IS NOT NULL AND dropoff_colombo_id IS NOT NULL
  AND n_passengers IS NOT NULL AND trip_date IS NOT NULL AND duration_min IS NOT NULL AND tip IS NOT NULL
  AND total_amount IS NOT NULL
