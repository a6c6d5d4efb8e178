"""Shared parsing of exported trip fields (CSV lines and workbook cells).

Every parser is a column expression with a strict pattern check before the cast, so a
value either parses exactly or becomes a quarantine reason; nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output column, export field name, kind.
TRIP_FIELDS = [
    ("cab_driver_id", "Cab_Driver_ID", "long"),
    ("gender", "Gender", "text"),
    ("pickup_colombo_id", "PickUp_Colombo_ID", "int"),
    ("dropoff_colombo_id", "DropOff_Colombo_ID", "double"),
    ("n_passengers", "N_Passengers", "int"),
    ("trip_date", "Date", "date"),
    ("pickup_time", "PickUp_Time", "text"),
    ("duration_min", "Duration_Min", "int"),
    ("tip", "Tip", "double"),
    ("total_amount", "Total_Amount", "double"),
]

WHOLE = r"^[+-]?[0-9]+$"
WHOLE_OR_POINT_ZERO = r"^[+-]?[0-9]+(\.0+)?$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Spreadsheet serial days count from this date (serial 1 is 1899-12-31).
SERIAL_EPOCH = "1899-12-30"


def parse_whole(text: Column, kind: str, allow_point_zero: bool = False) -> Column:
    """Whole number text -> long/int, null when it does not match or does not fit."""
    pattern = WHOLE_OR_POINT_ZERO if allow_point_zero else WHOLE
    digits = F.regexp_replace(text, r"\.0+$", "") if allow_point_zero else text
    return F.when(text.rlike(pattern), digits.try_cast("decimal(38,0)").try_cast(kind))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """yyyy-MM-dd naming a real day ('2026-02-30' gives null)."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_serial_or_iso_date(text: Column) -> Column:
    """A whole spreadsheet serial day number (optionally '.0') or an ISO date."""
    serial = parse_whole(text, "int", allow_point_zero=True)
    return F.when(serial.isNotNull(), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial)) \
        .otherwise(parse_iso_date(text))


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)
