"""Exported CSV files, given as (file_name, line_no, line) rows, to typed trip rows.

Each file's first line is its header and sets the field order of that file. A line is
loaded when it has exactly ten fields and every field parses; blank lines and repeated
header lines are skipped; everything else goes to a quarantine table with the reason.
The header is found per file by one aggregation and joined back by file name, so files
are parsed in parallel and no file is read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.session import scratch_path
from tripstats.sources.exports import TRIP_FIELDS, empty_as_null, parse_decimal, parse_iso_date, parse_whole
from tripstats.sources.tables import read_table

LOADED_COLUMNS = ["file_name", "line_no"] + [name for name, _, _ in TRIP_FIELDS]


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def dequote(text: Column) -> Column:
    """A field wholly in double quotes loses them (no escaped quotes occur)."""
    return F.regexp_replace(text, r'^"(.*)"$', "$1")


def split_fields(text: Column) -> Column:
    """Comma-separated fields, quotes kept (see :func:`dequote`)."""
    return F.split(text, ",", -1)


def _parse(text: Column, kind: str) -> Column:
    if kind in ("long", "int"):
        return parse_whole(text, kind)
    if kind == "double":
        return parse_decimal(text)
    if kind == "date":
        return parse_iso_date(text)
    return empty_as_null(text)


def file_headers(cleaned: DataFrame) -> DataFrame:
    """Per file: the header's line number and text, and each export field's 1-based
    position in it (0 when absent). One small row per file."""
    headers = cleaned.groupBy("file_name").agg(
        F.min("line_no").alias("__header_no"), F.min_by("__text", "line_no").alias("__header"))
    names = F.transform(split_fields(F.col("__header")), dequote)
    return headers.select("file_name", "__header_no", "__header", *[
        F.array_position(names, export_name).cast("int").alias(f"__pos_{name}")
        for name, export_name, _ in TRIP_FIELDS])


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """All non-skipped data lines with parsed fields and a ``reasons`` array (empty = loaded).

    Header positions are resolved once per file, so each line costs one split and ten
    field parses, all in generated code.
    """
    cleaned = lines.select("file_name", "line_no", clean_line(F.col("line")).alias("__text"))
    joined = cleaned.join(file_headers(cleaned), "file_name")
    data = joined.where((F.col("line_no") != F.col("__header_no")) & (F.trim("__text") != "")
                        & (F.col("__text") != F.col("__header")))
    data = data.withColumn("__fields", split_fields(F.col("__text")))
    ten = F.size("__fields") == 10
    parsed, reasons = [], [F.when(~ten, F.lit("field_count"))]
    for name, _, kind in TRIP_FIELDS:
        pos = F.col(f"__pos_{name}")
        raw = F.when((pos > 0) & ten, dequote(F.element_at(F.col("__fields"), pos)))
        value = _parse(raw, kind)
        parsed.append(value.alias(name))
        if kind != "text":
            reasons.append(F.when(ten & value.isNull(), F.lit(f"bad_{name}")))
        else:
            reasons.append(F.when(ten & (pos == 0), F.lit(f"missing_{name}")))
    row = F.struct(F.col("file_name"), F.col("line_no"), F.col("__text"), *parsed,
                   F.array_compact(F.array(*reasons)).alias("reasons"))
    # Emitted through a generator so that filters on ``reasons`` are not inlined into the
    # field parsers: each line is parsed once, not once per use of its fields.
    return data.select(F.inline(F.array(row)))


def load_csv_lines(lines: DataFrame) -> DataFrame:
    """Loaded trip rows, one per parseable data line (repeats kept)."""
    parsed = parse_csv_lines(lines)
    return parsed.where(F.size("reasons") == 0).select(*LOADED_COLUMNS)


def quarantined_csv_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_csv_lines(lines)
    return parsed.where(F.size("reasons") > 0).select(
        "file_name", "line_no", F.col("__text").alias("line"), F.concat_ws(",", "reasons").alias("reason"))


def write_line_tables(lines: DataFrame, out_dir: str) -> None:
    """Parse every line once and write it under ``out_dir``: to ``loaded=true``, or to ``loaded=false`` with its text and reasons."""
    parsed = parse_csv_lines(lines)
    loaded = F.size("reasons") == 0
    parsed.select(*LOADED_COLUMNS, F.when(~loaded, F.col("__text")).alias("line"), F.concat_ws(",", "reasons").alias("reason"),
                  loaded.alias("loaded")).write.partitionBy("loaded").parquet(out_dir)


def read_line_tables(spark: SparkSession, out_dir: str, loaded: bool) -> DataFrame:
    """The loaded trips, or the quarantined lines, that :func:`write_line_tables` wrote."""
    columns = LOADED_COLUMNS if loaded else ["file_name", "line_no", "line", "reason"]
    kinds = {"file_name": "string", "line_no": "bigint", **{name: "string" if kind == "text" else kind for name, _, kind in TRIP_FIELDS}}
    schema = ", ".join(f"{name} {kind}" for name, kind in (kinds | {"line": "string", "reason": "string", "loaded": "boolean"}).items())
    return spark.read.schema(schema).parquet(out_dir).where(F.col("loaded") == loaded).select(*columns)


def run_csv_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported CSV files; lines that do not parse go to the quarantine in the same write."""
    out_dir = scratch_path(spark, "csv_trips")
    write_line_tables(read_table(spark, data_dir, "trip_csv_lines", schemas.CSV_LINES), out_dir)
    return read_line_tables(spark, out_dir, loaded=True)


def run_csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of the exported CSV files that do not parse, with the reasons."""
    return quarantined_csv_lines(read_table(spark, data_dir, "trip_csv_lines", schemas.CSV_LINES))
