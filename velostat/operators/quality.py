"""Data-quality audit of a raw trip table.

Each check is one aggregation over one scan. Shares are exact: counts are
longs and percentages round half-up in integer arithmetic. A share of an
empty table is NULL rather than an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.exprs import count_if, duration_interval, in_range, inverted, pct
from velostat.schema import TRIP_COLUMNS

# The study year: rides must start on a date in it and end by the next New Year's Day.
STUDY_START = dt.date(2022, 1, 1)
STUDY_LAST_START = dt.date(2022, 12, 31)
STUDY_LAST_END = dt.date(2023, 1, 1)

NULL_PROFILE_VIEW = "table_columns_missing"
MISSING_STATION_LABEL = "No start or end station"


def _unrounded_share(part: Column, whole: Column) -> Column:
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def preview(df: DataFrame, n: int = 50) -> DataFrame:
    """Any n rows of the table (all if it has fewer), read from as few files as that takes."""
    return df.limit(n)


def duration_histogram(df: DataFrame, only_in_range: bool = False) -> DataFrame:
    """Rides per exact duration, ascending, NULL last."""
    if only_in_range:
        df = df.where(in_range())
    return (
        df.groupBy(duration_interval().alias("duration"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("duration").asc_nulls_last())
    )


def duration_in_range_share(df: DataFrame) -> DataFrame:
    """Rides lasting 1 to 60 minutes, both ends included, and their share of all rides."""
    return (
        df.agg(count_if(in_range()).alias("count"), F.count(F.lit(1)).alias("total"))
        .withColumn("percentage", pct(F.col("count"), F.col("total")))
    )


def null_ride_id_count(df: DataFrame) -> DataFrame:
    """One labelled row counting NULL ride ids."""
    return df.agg(count_if(F.col("ride_id").isNull()).alias("count")).select(
        F.lit("ride_id").alias("variable"), "count"
    )


def duplicate_keys(df: DataFrame, key: str = "ride_id") -> DataFrame:
    """Non-NULL key values on two or more rows, with their row counts.

    The partial aggregation before the shuffle folds a hot key to one row per task.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def ride_id_length_histogram(df: DataFrame) -> DataFrame:
    """Rows per ride id length in characters; NULL ids form a NULL group, sorted last."""
    return (
        df.groupBy(F.length("ride_id").cast("int").alias("ride_id_length"))
        .agg(F.count(F.lit(1)).alias("count_of_length"))
        .orderBy(F.col("ride_id_length").asc_nulls_last())
    )


def _null_counters(columns: list[str]) -> list[Column]:
    return [count_if(F.col(c).isNull()).alias(c) for c in columns]


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count of every column, zeros included, from one scan."""
    columns = columns or TRIP_COLUMNS
    wide = df.agg(*_null_counters(columns))
    return wide.unpivot([], columns, "variable", "count")


def missing_cells_total(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL cells over the whole table."""
    profile = null_profile(df, columns)
    return profile.agg(F.sum("count").cast("long").alias("missing_cells"))


def null_profile_view(
    df: DataFrame, view: str = NULL_PROFILE_VIEW, columns: list[str] | None = None
) -> DataFrame:
    """Publish the NULL profile as a temporary view and read it back through the view."""
    null_profile(df, columns).createOrReplaceTempView(view)
    return df.sparkSession.table(view)


def null_profile_share(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each column's NULLs as a share of all rows, highest first."""
    columns = columns or TRIP_COLUMNS
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *_null_counters(columns))
    return (
        wide.unpivot(["_rows"], columns, "variable", "count")
        .select("variable", "count", pct(F.col("count"), F.col("_rows")).alias("percentage"))
        .orderBy(F.col("percentage").desc_nulls_first(), F.col("variable"))
    )


def _missing_station() -> Column:
    return F.col("start_station_name").isNull() | F.col("end_station_name").isNull()


def missing_station_share(df: DataFrame) -> DataFrame:
    """Rides lacking a start or an end station name, and their share of all rides."""
    return df.agg(
        count_if(_missing_station()).alias("cant_rows"), F.count(F.lit(1)).alias("total")
    ).select(
        F.lit(MISSING_STATION_LABEL).alias("null_variable"),
        "cant_rows",
        "total",
        pct(F.col("cant_rows"), F.col("total")).alias("percentage"),
    )


def _at_midnight(ts: str) -> Column:
    return F.col(ts) == F.to_date(ts).cast("timestamp_ntz")


def _is_midnight_ride() -> Column:
    return _at_midnight("started_at") | _at_midnight("ended_at")


def midnight_rides(df: DataFrame) -> DataFrame:
    """Rides starting or ending at exactly 00:00:00.000000."""
    return df.where(_is_midnight_ride()).select("ride_id", "started_at", "ended_at")


def _in_study_year() -> Column:
    return F.to_date("started_at").between(F.lit(STUDY_START), F.lit(STUDY_LAST_START)) & F.to_date(
        "ended_at"
    ).between(F.lit(STUDY_START), F.lit(STUDY_LAST_END))


def valid_date_range_share(df: DataFrame) -> DataFrame:
    """Unrounded share of rides dated inside the study year."""
    return df.agg(
        _unrounded_share(count_if(_in_study_year()), F.count(F.lit(1))).alias("percentage")
    )


def ordered_timestamps_share(df: DataFrame) -> DataFrame:
    """Unrounded share of rides whose start is strictly before their end."""
    return df.agg(
        _unrounded_share(
            count_if(F.col("started_at") < F.col("ended_at")), F.count(F.lit(1))
        ).alias("percentage")
    )


def inverted_timestamps_count(df: DataFrame) -> DataFrame:
    """Rides starting at or after their end."""
    return df.agg(count_if(inverted()).alias("count"))


# Names of the audit checks, in report order.
AUDIT_CHECKS = (
    ["rows"]
    + [f"null_{c}" for c in TRIP_COLUMNS]
    + [
        "missing_cells",
        "duplicate_ride_ids",
        "missing_station",
        "midnight",
        "valid_dates",
        "ordered",
        "inverted",
        "in_range",
    ]
)


def audit(df: DataFrame) -> DataFrame:
    """Every audit check in one job: one row per check with its count and share of rows.

    The row-level counters come from one global aggregation, which leaves each
    task as a single row; they are unpivoted into one row per check. The
    duplicate-id count needs the ids grouped, so it reads only the ride_id
    column and shuffles one partial count per id and task; its row, which has
    no share, is appended to the others.
    """
    null_counts = [count_if(F.col(c).isNull()).alias(f"null_{c}") for c in TRIP_COLUMNS]
    counters = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *null_counts,
        count_if(_missing_station()).alias("missing_station"),
        count_if(_is_midnight_ride()).alias("midnight"),
        count_if(_in_study_year()).alias("valid_dates"),
        count_if(F.col("started_at") < F.col("ended_at")).alias("ordered"),
        count_if(inverted()).alias("inverted"),
        count_if(in_range()).alias("in_range"),
    ).withColumn("missing_cells", sum((F.col(f"null_{c}") for c in TRIP_COLUMNS), F.lit(0)).cast("long"))
    row_checks = [c for c in AUDIT_CHECKS if c != "duplicate_ride_ids"]
    long = counters.withColumn("_rows", F.col("rows")).unpivot(["_rows"], row_checks, "check", "count")
    shares = long.select(
        "check",
        F.col("count").cast("long").alias("count"),
        pct(F.col("count"), F.col("_rows")).alias("percentage"),
    )
    dup = (
        duplicate_keys(df.select("ride_id"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.lit("duplicate_ride_ids").alias("check"),
            F.col("count").cast("long").alias("count"),
            F.lit(None).cast("double").alias("percentage"),
        )
    )
    return shares.unionByName(dup)


def approx_distinct_ride_ids(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ride ids, and the exact row count.

    The sketch merges register maxima, so the estimate does not depend on how
    rows fall into tasks and repeats on reruns. rsd 0.01 puts 5% at five standard errors.
    """
    return df.agg(
        F.approx_count_distinct("ride_id", rsd).cast("long").alias("distinct_ride_ids"),
        F.count(F.lit(1)).alias("rows"),
    )
