"""Small helpers for jobs that write a table and hand back what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.session import list_dirs, path_exists

__all__ = ["write_and_read", "spread_groups", "path_exists", "list_dirs"]


def write_and_read(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write df as Parquet and return the stored table, which cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """df dealt by keys over as many tasks as the session shuffles to.

    For groups that are small but take long to work on: Spark would put them
    together into a few tasks by their size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
