"""Session and scratch-space helpers.

The caller owns the SparkSession. Jobs that must write (sinks, quarantine tables, stream
checkpoints) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``; only when that setting is missing (a laptop or a test) do they
create a folder of their own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "tripstats") -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no web UI.

    Shuffle partitions are 8 on a local master and the cluster's own setting elsewhere.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only when unset.

    ``spark.checkpoint.dir`` names the cluster's shared folder; the SparkContext's checkpoint
    directory is set from it if needed, so ``DataFrame.checkpoint`` writes there too.
    """
    spark_ctx = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or spark_ctx.getCheckpointDir()
    if not root:
        if not spark_ctx.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tripstats-")
    if not spark_ctx.getCheckpointDir():
        spark_ctx.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tripstats/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, in whatever file system its scheme names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value into Python tasks.

    Modules that define pandas UDFs call this, so executors run them without having the
    package installed (no ``--py-files`` needed).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
