"""Read the warehouse's Parquet tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaphist.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of a named table under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's explicit schema.

    Catalyst prunes columns and pushes filters into this scan, so callers select only
    what they use.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))



def spread(df: DataFrame) -> DataFrame:
    """Deal rows of a small, CPU-heavy table over all cores when its scan cannot split.

    A Parquet file with one row group is read by one task, and every narrow step after
    the scan runs in that task too. For a small table whose rows are expensive to
    process (such as XML documents) a round-robin shuffle is cheap and lets every core
    work; a table that arrives in many splits is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
