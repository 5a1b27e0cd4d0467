"""The ride-count cube: clean rides counted per year, month, weekday, season,
rider type, bike type and whole-minute length.

Every report follows from the cube by weighted sums, so writing it once lets
all 43 reports run over a table of at most a few tens of thousands of rows a
year instead of over the rides. The reports also accept the keyed rides
themselves (weight 1), which is how one report runs alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.functions.exprs import WEIGHT, dow_number, month_number

# Grouping columns of the cube, in table order.
CUBE_KEYS = ["year", "month", "dow", "season", "member_casual", "rideable_type", "duration_ride"]


def ride_keys(clean: DataFrame) -> DataFrame:
    """Project clean rides onto the cube's keys with a weight of 1 each (a narrow step)."""
    return clean.select(
        F.year("started_at").cast("int").alias("year"),
        month_number("started_at").cast("int").alias("month"),
        dow_number("started_at").cast("int").alias("dow"),
        "season",
        "member_casual",
        "rideable_type",
        "duration_ride",
        F.lit(1).cast("long").alias(WEIGHT),
    )


def ride_count_cube(clean: DataFrame) -> DataFrame:
    """Clean rides per combination of the cube's keys, NULL a value of its own.

    Partial aggregation before the shuffle bounds each task's output by the
    number of combinations, whatever the number of rides or how skewed they are.
    """
    return ride_keys(clean).groupBy(*CUBE_KEYS).agg(F.sum(WEIGHT).cast("long").alias(WEIGHT))


def write_cube(cube: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the cube as a Parquet table; AQE merges its small shuffle partitions."""
    cube.write.mode(mode).parquet(path)

