"""Streaming jobs: restarts, late and repeated deliveries, and replayed batches."""

from __future__ import annotations

import datetime as dt

from velostat.schema import FEED_SCHEMA, TRIP_SCHEMA
from velostat.session import new_run_dir
from velostat.streaming import feed_streams


def _msg(msg_id, received, event, ride, start=None, end=None, rider="member"):
    """A made-up feed message for the tests."""
    t0 = dt.datetime(2022, 12, 1, 8, 0)
    row = {f.name: None for f in FEED_SCHEMA.fields}
    row.update(msg_id=msg_id, received_at=t0 + dt.timedelta(minutes=received), event=event, ride_id=ride)
    if event != "void":
        row.update(
            rideable_type="classic_bike",
            started_at=start,
            ended_at=end,
            start_lat=41.9,
            start_lng=-87.6,
            member_casual=rider,
        )
    return row


D1 = dt.datetime(2022, 12, 1, 9, 0)
D2 = dt.datetime(2022, 12, 2, 9, 0)

# Arrival files, oldest first. Message 2 arrives twice. Message 3, a correction
# of ride B, arrives days late behind B's newer message 4, so it must lose.
# Message 8 revises ride A onto the next day and another rider type.
FILES = [
    [
        _msg(1, 0, "start", "A", D1),
        _msg(2, 5, "end", "A", D1, D1 + dt.timedelta(minutes=5)),
        _msg(4, 6, "end", "B", D1, D1 + dt.timedelta(minutes=9), rider="casual"),
    ],
    [
        _msg(2, 30, "end", "A", D1, D1 + dt.timedelta(minutes=5)),
        _msg(5, 31, "end", "C", D2, D2 + dt.timedelta(minutes=7)),
        _msg(6, 32, "void", "C"),
    ],
    [
        _msg(3, 2000, "correction", "B", D2, D2 + dt.timedelta(minutes=9), rider="member"),
        _msg(7, 2001, "correction", "T1", D2, D2 + dt.timedelta(minutes=3)),
        _msg(8, 2002, "correction", "A", D2, D2 + dt.timedelta(minutes=6), rider="casual"),
    ],
]


def _land(spark, folder, i):
    rows = [tuple(m[f.name] for f in FEED_SCHEMA.fields) for m in FILES[i]]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _run(start, spark, landing, out, ckpt):
    stream = feed_streams.read_feed_stream(spark, f"{landing}/*", files_per_batch=1)
    start(stream, out, ckpt).awaitTermination()


def test_dedup_survives_restart_and_late_copies(spark):
    run = new_run_dir(spark, "test-stream-dedup")
    landing, table, ckpt = f"{run}/landing", f"{run}/table", f"{run}/ckpt"
    _land(spark, landing, 0)
    _run(feed_streams.start_dedup, spark, landing, table, ckpt)
    assert sorted(r.msg_id for r in feed_streams.read_dedup(spark, table).collect()) == [1, 2, 4]
    # The query stops; more files arrive, including a later copy of message 2.
    _land(spark, landing, 1)
    _land(spark, landing, 2)
    _run(feed_streams.start_dedup, spark, landing, table, ckpt)
    _run(feed_streams.start_dedup, spark, landing, table, ckpt)
    got = feed_streams.read_dedup(spark, table)
    assert sorted(r.msg_id for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    first = got.where("msg_id = 2").first()
    assert first.received_at == dt.datetime(2022, 12, 1, 8, 5)


def test_replayed_batch_writes_nothing_twice(spark):
    run = new_run_dir(spark, "test-stream-replay")
    rows = [tuple(m[f.name] for f in FEED_SCHEMA.fields) for m in FILES[0]]
    batch = spark.createDataFrame(rows, FEED_SCHEMA)
    for _ in range(2):
        feed_streams._append_new(spark, batch, f"{run}/t", ["msg_id"])
    assert spark.read.parquet(f"{run}/t").count() == 3


def test_upsert_stream_after_restart(spark):
    run = new_run_dir(spark, "test-stream-upsert")
    landing, table, ckpt = f"{run}/landing", f"{run}/table", f"{run}/ckpt"
    trips = spark.createDataFrame(
        [
            ("T1", "electric_bike", D1, D1 + dt.timedelta(minutes=2), None, None, None, None, 41.0, -87.0, None, None, "casual"),
            ("T2", "classic_bike", D1, D1 + dt.timedelta(minutes=4), None, None, None, None, 41.0, -87.0, None, None, "member"),
            ("T2", "classic_bike", D1, D1 + dt.timedelta(minutes=4), None, None, None, None, 41.0, -87.0, None, None, "member"),
        ],
        TRIP_SCHEMA,
    )
    feed_streams.init_trip_table(spark, trips, table)
    _land(spark, landing, 0)
    _run(feed_streams.start_upsert, spark, landing, table, ckpt)
    _land(spark, landing, 1)
    _land(spark, landing, 2)
    _run(feed_streams.start_upsert, spark, landing, table, ckpt)
    cur = feed_streams.read_trip_table(spark, table)
    by_ride = {}
    for r in cur.collect():
        by_ride.setdefault(r.ride_id, []).append(r)
    assert sorted(by_ride) == ["A", "B", "T1", "T2"]
    assert len(by_ride["T2"]) == 2, "untouched repeated rows pass unchanged"
    assert by_ride["T1"][0].member_casual == "member", "a correction replaces a trips row"
    assert by_ride["B"][0].started_at == D1, "a late message with a lower msg_id loses"
    assert (by_ride["A"][0].started_at, by_ride["A"][0].member_casual) == (D2, "casual")


def test_running_counts_follow_revisions(spark):
    run = new_run_dir(spark, "test-stream-counts")
    landing, out, ckpt = f"{run}/landing", f"{run}/changes", f"{run}/ckpt"
    _land(spark, landing, 0)
    _run(feed_streams.start_rides_by_day, spark, landing, out, ckpt)
    counts = {(r.ride_date, r.member_casual): r.rides for r in feed_streams.read_rides_by_day(spark, out).collect()}
    assert counts == {(D1.date(), "member"): 1, (D1.date(), "casual"): 1}
    _land(spark, landing, 1)
    _land(spark, landing, 2)
    _run(feed_streams.start_rides_by_day, spark, landing, out, ckpt)
    counts = {(r.ride_date, r.member_casual): r.rides for r in feed_streams.read_rides_by_day(spark, out).collect()}
    # A moved to the next day as a casual ride; B kept its newer message; C was
    # voided in the batch that finished it; T1 is a finished member ride.
    assert counts == {(D1.date(), "casual"): 1, (D2.date(), "casual"): 1, (D2.date(), "member"): 1}
    feed_streams.compact_log(spark, out)
    assert feed_streams.read_log(spark, out).count() == 4  # one message for each ride
    again = {(r.ride_date, r.member_casual): r.rides for r in feed_streams.read_rides_by_day(spark, out).collect()}
    assert again == counts
