"""What the operators of this package share: reading tables, saving stages, stable samples."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can read, so a lost executor
    costs a re-read and not a recomputation.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def saved_in_buckets(frame: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like :func:`saved`, with the files dealt by ``key``, so that joins on it need no shuffle.

    Spark writes such files only as a table. Its name is dropped again at once; the files stay.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    frame.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    read = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return read


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for ids whose crc32, taken of the id as text, leaves ``fold`` modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def stable_sample(frame: DataFrame, key: str, groups: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``groups``, the same ones on every run.

    Rows are chosen by a hash of ``key`` against a threshold taken from the group sizes, so
    nothing is sorted and the result stays bounded whatever the size of the table. Groups
    are expected to be few (class labels, languages); a null group is left out.
    """
    sizes = frame.where(F.col(groups).isNotNull()).groupBy(groups).count().collect()
    spread = F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003
    chosen = F.lit(False)
    for value, count in sizes:
        chosen = chosen | ((F.col(groups) == F.lit(value)) & (spread < most / count))
    return frame.where(chosen)
