"""From raw trips to the clean table.

Four steps, applied in order. Each is a narrow transformation, so the whole
cleaning runs inside the scan's stage with no shuffle. Rows whose test is
NULL (a missing timestamp) are kept, as a row-level delete would keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from velostat.functions.exprs import (
    MAX_RIDE_SECONDS,
    MIN_RIDE_SECONDS,
    drop_where,
    in_range,
    inverted,
    season_of,
    whole_minutes,
)


def drop_inverted_rides(df: DataFrame) -> DataFrame:
    """Remove rides that start at or after they end."""
    return drop_where(df, inverted())


def drop_duration_outliers(
    df: DataFrame, lo_seconds: int = MIN_RIDE_SECONDS, hi_seconds: int = MAX_RIDE_SECONDS
) -> DataFrame:
    """Remove rides shorter than lo or longer than hi seconds, judged on the exact duration."""
    return drop_where(df, ~in_range(lo_seconds, hi_seconds))


def add_duration_ride(df: DataFrame) -> DataFrame:
    """Add duration_ride: whole minutes, ties to even."""
    return df.withColumn("duration_ride", whole_minutes())


def add_season(df: DataFrame) -> DataFrame:
    """Add season from the month of started_at."""
    return df.withColumn("season", season_of("started_at"))


def clean(df: DataFrame) -> DataFrame:
    """Raw trips to the 15-column clean table."""
    return (
        df.transform(drop_inverted_rides)
        .transform(drop_duration_outliers)
        .transform(add_duration_ride)
        .transform(add_season)
    )


def write_clean(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a clean table partitioned by season.

    Reports filtered to one season then read only that season's files. Rows are
    clustered by season inside each task first, so a task writes one file per
    season instead of one per season and input split.
    """
    (
        df.sortWithinPartitions("season")
        .write.mode(mode)
        .partitionBy("season")
        .parquet(path)
    )
