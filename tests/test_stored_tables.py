"""Stored tables are replaced, refreshed and gone on with, not made twice; ride lengths don't depend on the time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of, same_multiset
from velostat.operators import cleaning, feed, history, refresh, restated
from velostat.operators.cube import ride_keys
from velostat.plans import catalog, jobs
from velostat.schema import CLEAN_SCHEMA, FEED_SCHEMA, TRIP_COLUMNS, TRIP_LINE_SCHEMA, TRIP_SCHEMA
from velostat.session import complete_versions, list_dirs, new_run_dir
from velostat.sources import tables, trip_files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_in_portions_equals_one_merge(spark, root, folder):
    data_dir, table = f"{root}/{folder}", new_run_dir(spark, "t")
    trips, lines, messages = (
        read(spark, data_dir) for read in (tables.read_trips, tables.read_trip_lines, tables.read_trip_feed)
    )
    refresh.start_clean_table(spark, table, trips)
    refresh.refresh_clean_table(spark, table, lines.where("file_name < '202206'"), messages.where("msg_id % 3 = 0"))
    refresh.refresh_clean_table(spark, table, lines, messages)
    states = list_dirs(spark, table)
    refresh.refresh_clean_table(spark, table, lines, messages)
    assert list_dirs(spark, table) == states, "no new input, no new state"
    delivered = trip_files.valid_rows(trip_files.parse_trip_lines(lines)).select(*TRIP_COLUMNS)
    wanted = cleaning.clean(feed.upsert_feed(trips.unionByName(delivered), messages))
    for _ in range(2):
        got = refresh.read_clean_table(spark, table)
        assert got.columns == CLEAN_SCHEMA.fieldNames()
        assert same_multiset(rows_of(got), rows_of(wanted.select(*got.columns)))
        refresh.fold_clean_table(spark, table)
        refresh.refresh_clean_table(spark, table, lines, messages)
    assert len(list_dirs(spark, table)) == len(states) + 2, "a folded table has all files and messages"


def _message(number: int, event: str, ride: str | None, minutes: int) -> tuple:
    """A message made up for these tests."""
    start = dt.datetime(2022, 12, 1, 10)
    trip = (ride, "classic_bike", start, start + dt.timedelta(minutes=minutes), *[None] * 8, "member")
    return (number, start + dt.timedelta(hours=number), event, *(trip if event != "void" else (ride, *[None] * 12)))


def test_a_refresh_writes_what_it_takes_in(spark, root):
    table, none = new_run_dir(spark, "t"), spark.createDataFrame([], TRIP_LINE_SCHEMA)
    trips = tables.read_trips(spark, f"{root}/sf0.001")
    unnamed = trips.limit(3).withColumn("ride_id", F.lit(None).cast("string"))
    refresh.start_clean_table(spark, table, trips.unionByName(unnamed))
    before = refresh.read_clean_table(spark, table).count()
    take_in = lambda *messages: refresh.refresh_clean_table(spark, table, none, spark.createDataFrame(list(messages), FEED_SCHEMA))
    for _ in range(3):  # a message without a ride id is one more ride, and applied once
        take_in(_message(1, "end", None, 10), _message(2, "end", "new", 10))
        assert refresh.read_clean_table(spark, table).count() == before + 2
    assert len(list_dirs(spark, table)) == 2
    last = f"{table}/{max(list_dirs(spark, table), key=lambda n: n[-8:])}"
    assert spark.read.parquet(f"{last}/rows").count() == 0 and spark.read.parquet(f"{last}/messages").count() == 2
    take_in(_message(4, "void", "new", 0))
    take_in(_message(3, "correction", "new", 20))  # older than what is known
    assert refresh.read_clean_table(spark, table).count() == before + 1


def test_history_in_portions_and_past_states(spark, root):
    trips, messages = (read(spark, f"{root}/sf0.01") for read in (tables.read_trips, tables.read_trip_feed))
    table = new_run_dir(spark, "t")
    for portion in (messages.where("msg_id % 3 = 0"), messages, messages):
        history.write_history(spark, table, trips, portion)
    assert len(list_dirs(spark, table)) == 2, "the same messages change nothing"
    found = history.read_history(spark, table)
    assert same_multiset(rows_of(found), rows_of(history.trip_history(trips, messages)))
    now = found.where("known_to IS NULL").select(*TRIP_COLUMNS)
    assert same_multiset(rows_of(now), rows_of(feed.upsert_feed(trips, messages).select(*TRIP_COLUMNS)))
    then = "2022-12-15 12:00:00"
    by_then = messages.where(F.col("received_at") <= F.lit(then).cast("timestamp_ntz"))
    assert same_multiset(rows_of(history.as_known_at(found, then)), rows_of(feed.upsert_feed(trips, by_then).select(*TRIP_COLUMNS)))


def test_restated_figures_are_all_that_differ(spark, root):
    before = jobs.clean_trips(spark, f"{root}/sf0.001")
    after = before.where("ride_id < 'C' OR season = 'Fall'").withColumn("duration_ride", F.col("duration_ride") + (F.col("season") == "Fall").cast("int"))
    names = ["rides_by_year_user", "busiest_dow_winter", "length_histogram_fall", "avg_length_by_user", "hours_total", "hours_by_season"]
    reports = {name: catalog.REPORTS[name] for name in names}

    def figures(clean) -> dict:
        found = {}
        for name, report in reports.items():
            for row in report(ride_keys(clean)).collect():
                row = {c: v for c, v in row.asDict().items() if c != "season_num"}
                label = None if name == "hours_total" else str(row.pop(next(iter(row))))
                found |= {(name, label, c): v for c, v in row.items()}
        return found

    old, new = figures(before), figures(after)
    want = {(*k, old.get(k), new.get(k)) for k in old | new if old.get(k) != new.get(k)}
    assert {tuple(r) for r in restated.restated_figures(before, after, reports).collect()} == want and len(want) > 20


def test_jobs_on_a_named_table(spark, root):
    data_dir = f"{root}/sf0.001"
    for job in (jobs.clean_trips, jobs.load_trip_files, jobs.refresh_clean_trips):
        table = new_run_dir(spark, "t")
        first = job(spark, data_dir, table).count()
        assert job(spark, data_dir, table).count() == first > 0
    for job in (jobs.stream_dedup_trip_feed, jobs.stream_trip_feed_upsert, jobs.stream_rides_by_day_user, jobs.stream_overdue_rides):
        folder = new_run_dir(spark, "t")
        first = rows_of(job(spark, data_dir, folder))
        assert same_multiset(rows_of(job(spark, data_dir, folder)), first)


def test_loader_takes_quotes_digits_and_nothing(spark):
    quoted = '"A1","classic_bike","2022-05-01 10:00:00","2022-05-01 10:10:00","","7","x","8","41.9","-87.6","","","member"'
    table = new_run_dir(spark, "t")
    empty = spark.createDataFrame([], TRIP_LINE_SCHEMA)
    assert trip_files.load_trip_files(spark, empty, table).count() == 0
    lines = spark.createDataFrame([("202205", 1, quoted)], TRIP_LINE_SCHEMA)
    for _ in range(2):  # a name of digits stays text, so the file is known again
        row = trip_files.load_trip_files(spark, lines, table).collect()
        assert len(row) == 1
    start = dt.datetime(2022, 5, 1, 10)
    trip = ("A1", "classic_bike", start, start + dt.timedelta(minutes=10), None, "7", "x", "8", 41.9, -87.6, None, None, "member")
    assert tuple(row[0]) == (*trip, "202205", 1, None, None)
    assert len(complete_versions(spark, table)) == 3


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Europe/London"])
def test_ride_lengths_in_every_time_zone(spark, zone):
    # Made-up rides in the hours that Chicago and London skip in spring.
    starts = [dt.datetime(2022, 3, 13, 1, 40), dt.datetime(2022, 3, 27, 0, 40)]
    rows = [("r", "b", s, s + dt.timedelta(minutes=30), *[None] * 8, "member") for s in starts]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = cleaning.clean(spark.createDataFrame(rows, TRIP_SCHEMA)).select("duration_ride", F.hour("started_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in found] == [(30, 1), (30, 0)]
