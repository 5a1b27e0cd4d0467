"""Every version of each ride with the time it was known, so that a past report can be made again as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from velostat.operators.feed import VOID
from velostat.schema import FEED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from velostat.session import complete_parts, next_part

HISTORY_SCHEMA = StructType([*TRIP_SCHEMA, *StructType().add("known_from", TimestampNTZType()).add("known_to", TimestampNTZType())])


def trip_history(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """The trip columns of every version of a ride, with the time from known_from up to known_to in which it was the known one.

    At any time the known message of a ride is the highest-numbered one received
    by then; a void gives no row. Rows of trips were known from the start
    (NULL) until the first message of their ride. A known_to of NULL marks what
    is known now.
    """
    by_ride = Window.partitionBy("ride_id").orderBy("received_at")
    # Of messages received at the same instant only the highest counts.
    arrived = feed.groupBy("ride_id", "received_at").agg(F.max_by(F.struct("event", *TRIP_COLUMNS), "msg_id").alias("message"), F.max("msg_id").alias("msg_id"))
    before = F.max("msg_id").over(by_ride.rowsBetween(Window.unboundedPreceding, -1))
    taken = arrived.withColumn("before", before).where(F.col("before").isNull() | (F.col("msg_id") > F.col("before")))
    taken = taken.withColumn("known_to", F.lead("received_at").over(by_ride))
    versions = taken.where(F.col("message.event") != VOID).select(
        *(F.col(f"message.{c}") for c in TRIP_COLUMNS), F.col("received_at").alias("known_from"), "known_to"
    )
    first = feed.groupBy("ride_id").agg(F.min("received_at").alias("known_to"))
    never = F.lit(None).cast("timestamp_ntz")
    at_first = trips.join(first, "ride_id", "left").select(*TRIP_COLUMNS, never.alias("known_from"), "known_to")
    return at_first.unionByName(versions)


def as_known_at(history: DataFrame, instant: str) -> DataFrame:
    """The trips as they were known at an instant, such as '2022-12-15 08:00:00'."""
    at = F.lit(instant).cast("timestamp_ntz")
    began = F.col("known_from").isNull() | (F.col("known_from") <= at)
    return history.where(began & (F.col("known_to").isNull() | (at < F.col("known_to")))).select(*TRIP_COLUMNS)


def write_history(spark: SparkSession, folder: str, trips: DataFrame, feed: DataFrame) -> None:
    """Store the history in folder, or bring it up to date with messages that it doesn't have.

    The messages are kept beside it, as a late one can change periods long past.
    Without new messages nothing is written.
    """
    parts, columns = complete_parts(spark, folder), FEED_SCHEMA.fieldNames()
    if parts:
        known = spark.read.schema(FEED_SCHEMA).parquet(f"{parts[-1]}/messages")
        new = feed.join(known, ["ride_id", "msg_id", "received_at"], "left_anti").select(*columns)
        if new.isEmpty():
            return
        feed = known.unionByName(new)
    part = next_part(spark, folder, whole=True)
    feed.select(*columns).dropDuplicates(["ride_id", "msg_id", "received_at"]).write.parquet(f"{part}/messages")
    messages = spark.read.schema(FEED_SCHEMA).parquet(f"{part}/messages")
    trip_history(trips, messages).write.parquet(f"{part}/rows")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{complete_parts(spark, folder)[-1]}/rows")
