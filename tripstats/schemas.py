"""Declared schemas of the input tables and of the clean trip table."""

from pyspark.sql import types as T

RAW_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("cab_driver_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("pickup_colombo_id", T.IntegerType()),
    T.StructField("dropoff_colombo_id", T.DoubleType()),
    T.StructField("n_passengers", T.IntegerType()),
    T.StructField("trip_date", T.DateType()),
    T.StructField("pickup_time", T.StringType()),
    T.StructField("duration_min", T.IntegerType()),
    T.StructField("tip", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("export_ts", T.TimestampNTZType()),
])

CLEAN_TRIPS = T.StructType([
    f if f.name != "dropoff_colombo_id" else T.StructField("dropoff_colombo_id", T.IntegerType())
    for f in RAW_TRIPS.fields
])

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("in_city", T.BooleanType()),
    T.StructField("area_km2", T.DoubleType()),
])

LINEITEM_PRICES = T.StructType([
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_extendedprice", T.DoubleType()),
])

# Field names of the exported CSV files and workbooks, in the workbook's fixed order.
EXPORT_FIELDS = [
    "Cab_Driver_ID", "Gender", "PickUp_Colombo_ID", "DropOff_Colombo_ID", "N_Passengers",
    "Date", "PickUp_Time", "Duration_Min", "Tip", "Total_Amount",
]
