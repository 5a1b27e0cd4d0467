"""Keeping a stored clean table up to date with new trip files and feed messages.

The table grows by parts. The first holds the clean trips; every refresh adds one
with what is new: clean rows of new files, the files' names, and the messages that
are newer than those known for their rides. So a refresh writes as much as it takes
in, however large the table is. Readers put each ride's newest message in place of
its rows. fold_clean_table does that once and for all, and is worth running when
messages have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostat.operators.cleaning import clean
from velostat.operators.feed import VOID, latest_messages, newest_first
from velostat.plans.io import write_and_read
from velostat.schema import CLEAN_SCHEMA, FEED_SCHEMA, TRIP_COLUMNS
from velostat.session import complete_parts, new_run_dir, next_part
from velostat.sources.trip_files import parse_trip_lines, valid_rows

_FILES = StructType().add("file_name", "string")


def _read(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*(f"{part}/{table}" for part in complete_parts(spark, folder)))


def _store(part: str, rows: DataFrame, files: DataFrame, messages: DataFrame) -> None:
    files.write.parquet(f"{part}/files")
    messages.write.parquet(f"{part}/messages")
    rows.select(*CLEAN_SCHEMA.fieldNames()).write.parquet(f"{part}/rows")


def start_clean_table(spark: SparkSession, folder: str, trips: DataFrame) -> None:
    """Store the clean table of the trips in folder, unless it has one."""
    if not complete_parts(spark, folder):
        none = spark.createDataFrame([], _FILES), spark.createDataFrame([], FEED_SCHEMA)
        _store(next_part(spark, folder, whole=True), clean(trips), *none)


def _rows_without_messages(spark: SparkSession, folder: str, latest: DataFrame) -> DataFrame:
    """Rows of rides that no message names; those without an id are never named."""
    return _read(spark, folder, "rows", CLEAN_SCHEMA).join(latest.select("ride_id"), "ride_id", "left_anti")


def read_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows."""
    latest = latest_messages(_read(spark, folder, "messages", FEED_SCHEMA))
    revised = clean(latest.where(F.col("event") != VOID).select(*TRIP_COLUMNS))
    columns = CLEAN_SCHEMA.fieldNames()
    return _rows_without_messages(spark, folder, latest).select(*columns).unionByName(revised.select(*columns))


def refresh_clean_table(spark: SparkSession, folder: str, lines: DataFrame, feed: DataFrame) -> None:
    """Bring the stored table up to date with delivered file lines and feed messages.

    Files and messages that the table has are skipped, so they may be given
    again, and in any portions. A ride in the feed has one row, that of its
    newest message, and none if that is a void or breaks the cleaning rules.
    Messages without a ride id count as those of one more ride. Without new
    input nothing is written.
    """
    new_lines = lines.join(_read(spark, folder, "files", _FILES), "file_name", "left_anti")
    known = latest_messages(_read(spark, folder, "messages", FEED_SCHEMA))
    known = known.select(F.col("ride_id").alias("known_ride"), newest_first().alias("known_message"))
    newer = latest_messages(feed).join(known, F.col("ride_id").eqNullSafe(F.col("known_ride")), "left")
    newer = newer.where(F.col("known_message").isNull() | (newest_first() > F.col("known_message")))
    newer = write_and_read(spark, newer.select(*FEED_SCHEMA.fieldNames()), new_run_dir(spark, "newer_messages"))
    if new_lines.isEmpty() and newer.isEmpty():
        return
    # Stored first: the cleaning's filters would otherwise take each line apart again for every field they test.
    parsed = write_and_read(spark, parse_trip_lines(new_lines), new_run_dir(spark, "delivered_lines"))
    delivered = clean(valid_rows(parsed).select(*TRIP_COLUMNS))
    _store(next_part(spark, folder), delivered, new_lines.select("file_name").distinct(), newer)


def fold_clean_table(spark: SparkSession, folder: str) -> None:
    """Put all parts together into one; what is read from the table stays the same.

    Call it while no refresh runs. Parts before it are no longer read and may be
    deleted.
    """
    latest = latest_messages(_read(spark, folder, "messages", FEED_SCHEMA))
    files = _read(spark, folder, "files", _FILES).distinct()
    _store(next_part(spark, folder, whole=True), _rows_without_messages(spark, folder, latest), files, latest)
