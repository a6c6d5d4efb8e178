"""Read the input tables with declared schemas (no inference pass, no extra scan)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstats import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_cab_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cab_trips", schemas.RAW_TRIPS)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "colombo_zones", schemas.ZONES)
