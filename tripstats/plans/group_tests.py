"""The group tests on a table that is not trips: line prices by return flag.

Shows that the operators take any (group, value) columns: Levene and ANOVA of
``l_extendedprice`` across ``l_returnflag`` (a null flag is a group of its own).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.operators.anova import levene, one_way_anova
from tripstats.sources.tables import read_table


def group_tests(df: DataFrame, group: str, value: str) -> DataFrame:
    rows = df.select(group, value)
    lev = levene(rows, [], group, value).select(
        F.lit("levene").alias("test"), "groups", "n", "statistic", "p_value", "status")
    aov = one_way_anova(rows, [], group, value).select(
        F.lit("anova").alias("test"), "groups", "n", F.col("f_statistic").alias("statistic"), "p_value", "status")
    return lev.unionByName(aov)


def run_lineitem_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    lineitem = read_table(spark, data_dir, "lineitem").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.LINEITEM_PRICES.fields])
    return group_tests(lineitem, "l_returnflag", "l_extendedprice")
