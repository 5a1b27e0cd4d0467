"""Merging the live ride-message feed into the trip table.

A message carries a whole ride (``start`` lacks the end, ``void`` only names
the ride). For each ride the message with the highest ``msg_id`` is the truth;
a repeated delivery is the same message again, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.schema import FEED_COLUMNS, TRIP_COLUMNS

VOID = "void"


def dedup_messages(feed: DataFrame) -> DataFrame:
    """One row per msg_id: the copy with the earliest received_at.

    Copies of a message differ only in received_at, so min_by over a struct of
    the row is exact. The aggregate is partial before the shuffle. A copy without
    an arrival time counts as the last.
    """
    rest = [c for c in FEED_COLUMNS if c != "msg_id"]
    arrival = F.struct(F.col("received_at").isNull(), "received_at")
    return (
        feed.groupBy("msg_id")
        .agg(F.min_by(F.struct(*rest), arrival).alias("_m"))
        .select("msg_id", *[F.col(f"_m.{c}").alias(c) for c in rest])
    )


def newest_first() -> Column:
    """Ordering key of a ride's messages: highest msg_id, then its first delivery.

    Repeated deliveries of a message should be equal; where they are not, the
    copy that arrived first is taken, as deduplication does.
    """
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return F.struct(F.col("msg_id"), epoch - F.col("received_at"))


def latest_messages(feed: DataFrame) -> DataFrame:
    """One row per ride_id: its message with the highest msg_id (void messages included)."""
    rest = [c for c in FEED_COLUMNS if c not in ("ride_id",)]
    return (
        feed.groupBy("ride_id")
        .agg(F.max_by(F.struct(*rest), newest_first()).alias("_m"))
        .select("ride_id", *[F.col(f"_m.{c}").alias(c) for c in rest])
        .select(*FEED_COLUMNS)
    )


def apply_latest(trips: DataFrame, latest: DataFrame) -> DataFrame:
    """Trips with every ride named in ``latest`` replaced by its latest message.

    Trips rows of rides absent from the feed pass unchanged, repeated rows
    included; a ride whose latest message is a void has no row. The anti join
    shuffles both sides on ride_id unless AQE finds the feed side small enough
    to broadcast at run time; AQE also splits a skewed ride_id partition.
    """
    untouched = trips.join(latest.select("ride_id"), on="ride_id", how="left_anti")
    revised = latest.where(F.col("event") != VOID).select(*TRIP_COLUMNS)
    return untouched.select(*TRIP_COLUMNS).unionByName(revised)


def upsert_feed(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the feed into trips: the latest message per ride wins, voids delete.

    Applying the same feed to the result again gives the same rows.
    """
    return apply_latest(trips, latest_messages(feed))


def preview_changes(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """What merging the feed would do to each of its rides; the trips stay as they are.

    change is 'added', 'changed', 'unchanged', 'removed' (by a void) or 'ignored'
    (a void of a ride that isn't in trips). changed_columns names the columns in
    which the ride's latest message differs from any of its trips rows.
    """
    latest = latest_messages(feed).select("event", *TRIP_COLUMNS)
    stored = trips.select("ride_id", F.struct(*TRIP_COLUMNS).alias("trip"))
    differs = [F.max(~F.col(c).eqNullSafe(F.col(f"trip.{c}"))).alias(f"differs_{c}") for c in TRIP_COLUMNS]
    # One row for each ride: its trips rows are folded before they meet.
    found = (
        latest.join(stored, "ride_id")
        .groupBy("ride_id")
        .agg(F.count("*").alias("trips_rows"), *differs)
        .select(
            "ride_id",
            "trips_rows",
            F.array_compact(
                F.array(*(F.when(F.col(f"differs_{c}"), F.lit(c)) for c in TRIP_COLUMNS))
            ).alias("differing"),
        )
    )
    void, known = F.col("event") == VOID, F.col("trips_rows").isNotNull()
    changed = F.when(known & ~void, F.col("differing")).otherwise(F.array().cast("array<string>"))
    change = (
        F.when(void & known, "removed")
        .when(void, "ignored")
        .when(~known, "added")
        .when(F.size(changed) > 0, "changed")
        .otherwise("unchanged")
    )
    return latest.join(found, "ride_id", "left").select(
        "ride_id",
        change.alias("change"),
        F.coalesce("trips_rows", F.lit(0)).cast("long").alias("trips_rows"),
        changed.alias("changed_columns"),
    )
