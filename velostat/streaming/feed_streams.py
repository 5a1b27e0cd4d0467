"""Structured Streaming jobs over the live ride-message feed.

All three read the feed as a stream and keep their progress in a checkpoint,
so a stopped query restarts where it left off. Messages may arrive late, even
by days, and more than once; the stored results are the same as if every
message had arrived once and on time.

* ``start_dedup``        appends each message once to a stored table
* ``start_upsert``       keeps a stored trip table current with the feed
* ``start_rides_by_day`` keeps running ride counts per start date and rider type

Writes are idempotent per micro-batch: a batch that is replayed after a stop
writes only what it had not yet stored. The dedup and upsert batches look up
earlier results only within the batch's msg_id range, so Parquet statistics
skip files of other ranges; msg_id grows with time, so that range stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velostat.functions.exprs import MAX_RIDE_SECONDS, duration_seconds
from velostat.operators.feed import VOID, apply_latest, dedup_messages, latest_messages
from velostat.schema import FEED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from velostat.session import complete_versions, next_version, path_exists


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files under ``path`` (a folder or a glob).

    Files are taken oldest first, so batches follow arrival order.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def _msg_range(df: DataFrame) -> tuple[int, int] | None:
    row = df.agg(F.min("msg_id").alias("lo"), F.max("msg_id").alias("hi")).first()
    return None if row is None or row.lo is None else (row.lo, row.hi)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows not yet stored at path (matched on keys), looking only in their msg_id range.

    The batch's rows are used twice (for the range, then for the write), so
    they are kept for the batch; a lost executor's part is recomputed.
    """
    kept = rows.persist()
    try:
        bounds = _msg_range(kept)
        if bounds is None:
            return
        new = kept
        stored = _stored(spark, path, kept.schema)
        if stored is not None:
            seen = stored.where(F.col("msg_id").between(*bounds)).select(*keys)
            new = kept.join(seen, on=keys, how="left_anti")
        new.write.mode("append").parquet(path)
    finally:
        kept.unpersist()


# Deduplication


def start_dedup(stream: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each message of the stream once, as first delivered, to the table at ``table``."""
    spark = stream.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _append_new(spark, dedup_messages(batch), table, ["msg_id"])

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_dedup(spark: SparkSession, table: str) -> DataFrame:
    """The stored messages; no rows if the feed had none."""
    stored = _stored(spark, table, FEED_SCHEMA)
    return spark.createDataFrame([], FEED_SCHEMA) if stored is None else stored


# A log of the newest messages, on which the upsert and the running counts rest


def _start_log(stream: DataFrame, log: str, checkpoint: str, **trigger) -> StreamingQuery:
    spark = stream.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        path = (complete_versions(spark, log) or [f"{log}/version-00000000"])[-1]
        _append_new(spark, latest_messages(batch), path, ["ride_id", "msg_id", "received_at"])

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """The newest message of each ride and batch; no rows before the first batch."""
    versions = complete_versions(spark, log)
    return spark.read.schema(FEED_SCHEMA).parquet(versions[-1]) if versions else spark.createDataFrame([], FEED_SCHEMA)


def compact_log(spark: SparkSession, log: str) -> None:
    """Start a new version of the log with one message per ride; what is read from it stays the same.

    Each ride keeps its message number, so a message that arrives still later
    is judged as before. Call it while no stream writes to the log. Older
    versions are no longer read and may be deleted.
    """
    latest_messages(read_log(spark, log)).sort("msg_id").write.parquet(next_version(spark, log))


# Upsert into the trip table


def init_trip_table(spark: SparkSession, trips: DataFrame, table: str) -> None:
    """Store the starting trip rows once; a copy that was stopped is made anew, a finished one is kept."""
    if not complete_versions(spark, f"{table}/base"):
        trips.select(*TRIP_COLUMNS).write.parquet(next_version(spark, f"{table}/base"))


def start_upsert(stream: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the stored trip table at ``table`` current with the message stream.

    The table is its starting rows plus a log of each batch's newest message
    per ride; ``read_trip_table`` resolves the two. Storing changes instead of
    rewriting rows keeps a batch's cost to the size of the batch.
    """
    return _start_log(stream, f"{table}/changes", checkpoint, **trigger)


def read_trip_table(spark: SparkSession, table: str) -> DataFrame:
    """The current trip table: starting rows with each ride's newest message applied."""
    base = spark.read.schema(TRIP_SCHEMA).parquet(complete_versions(spark, f"{table}/base")[-1])
    return apply_latest(base, latest_messages(read_log(spark, f"{table}/changes")))


# Running counts of finished rides per start date and rider type


def start_rides_by_day(stream: DataFrame, log: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep what running counts of finished rides per start date and rider type need.

    Each batch adds the newest message of its rides to the log, as the upsert
    does, so a ride that a later message moves or voids is counted anew.
    """
    return _start_log(stream, log, checkpoint, **trigger)


def read_rides_by_day(spark: SparkSession, log: str) -> DataFrame:
    """Current counts: each ride is in the group of its newest message, unless that is a void or lacks an end."""
    finished = latest_messages(read_log(spark, log)).where((F.col("event") != VOID) & F.col("ended_at").isNotNull())
    return finished.groupBy(F.to_date("started_at").alias("ride_date"), "member_casual").agg(F.count("*").alias("rides"))


# Bikes that were taken out and not brought back in time


def start_overdue(stream: DataFrame, folder: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep each ride's newest message, and the newest arrival of any message, which is the list's clock."""
    spark = stream.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        log = (complete_versions(spark, f"{folder}/log") or [f"{folder}/log/version-00000000"])[-1]
        _append_new(spark, latest_messages(batch), log, ["ride_id", "msg_id", "received_at"])
        # A batch that runs again adds the same time again, which changes nothing.
        batch.agg(F.max("received_at").alias("now")).write.mode("append").parquet(f"{folder}/clock")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_overdue(spark: SparkSession, folder: str, most_minutes: int = MAX_RIDE_SECONDS // 60) -> DataFrame:
    """Rides under way for more than most_minutes when the newest message arrived.

    A ride leaves the list once its end or a void arrives, however late.
    """
    clock = _stored(spark, f"{folder}/clock", T.StructType().add("now", T.TimestampNTZType()))
    now = None if clock is None else clock.agg(F.max("now")).first()[0]
    out = duration_seconds("started_at", "now")
    newest = latest_messages(read_log(spark, f"{folder}/log")).withColumn("now", F.lit(now).cast("timestamp_ntz"))
    return newest.where((F.col("event") != VOID) & F.col("ended_at").isNull() & (out > 60 * most_minutes)).select(
        "ride_id",
        "rideable_type",
        "started_at",
        "start_station_id",
        "member_casual",
        F.floor(out / 60).cast("long").alias("minutes_out"),
    )
