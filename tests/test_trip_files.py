"""The trip-file loader against a plain-Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of, same_multiset
from velostat.plans import jobs
from velostat.schema import COORDINATE_COLUMNS, TIMESTAMP_COLUMNS, TRIP_COLUMNS, TRIP_LINE_SCHEMA
from velostat.session import new_run_dir
from velostat.sources import trip_files

HEADER = ",".join(TRIP_COLUMNS)


def _split(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _timestamp(s: str):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_force(lines):
    """Valid rows and invalid (file, line) pairs, decided one line at a time."""
    rows, bad = [], []
    for file_name, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        text = text[1:] if text.startswith("﻿") else text
        if text == "" or text == HEADER:
            continue
        raw = _split(text)
        ok = len(raw) == 13
        out = []
        if ok:
            for name, f in zip(TRIP_COLUMNS, raw):
                if f == "":
                    out.append(None)
                elif name in TIMESTAMP_COLUMNS:
                    v = _timestamp(f)
                    ok = ok and v is not None
                    out.append(v)
                elif name in COORDINATE_COLUMNS:
                    good = re.fullmatch(r"-?\d+(\.\d+)?", f) is not None
                    ok = ok and good
                    out.append(float(f) if good else None)
                elif len(f) >= 2 and f[0] == '"' and f[-1] == '"':
                    out.append(f[1:-1].replace('""', '"'))
                else:
                    out.append(f)
        if ok:
            rows.append(tuple(out) + (file_name, line_no))
        else:
            bad.append((file_name, line_no))
    return rows, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loader_matches_brute_force(spark, root, folder):
    data_dir = f"{root}/{folder}"
    lines = pq.read_table(f"{data_dir}/trip_lines.parquet").to_pylist()
    want_rows, want_bad = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in lines])
    got = jobs.load_trip_files(spark, data_dir)
    assert got.columns == TRIP_COLUMNS + ["file_name", "line_no"]
    assert same_multiset(rows_of(got), want_rows)
    table = trip_files.read_loaded(spark, got.inputFiles()[0].split("/version-")[0])
    bad = rows_of(trip_files.quarantined(table).select("file_name", "line_no"))
    assert sorted(bad) == sorted(want_bad)
    assert want_bad, "the delivered lines hold invalid lines to set aside"


def _lines_frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_LINE_SCHEMA)


GOOD = "A1,classic_bike,2022-05-01 10:00:00,2022-05-01 10:10:00,\"Dock, North\",7,\"The \"\"Loop\"\"\",8,41.9,-87.6,,,member"


def test_parse_edge_lines(spark):
    rows = [
        ("f1.csv", 1, "﻿" + HEADER + "\r"),
        ("f1.csv", 2, GOOD + "\r"),
        ("f1.csv", 3, ""),
        ("f1.csv", 4, HEADER),
        ("f1.csv", 5, ",electric_bike,2022-05-01 10:00:00,,,,,,41.9,-87.6,,,casual"),
        ("f1.csv", 6, GOOD.replace("2022-05-01 10:10:00", "2022-02-30 09:00:00")),
        ("f1.csv", 7, GOOD.replace("41.9", "41.88.2")),
        ("f1.csv", 8, GOOD + ",extra"),
        ("f1.csv", 9, GOOD.replace("41.9", "-")),
        ("f2.csv", 1, GOOD.replace("-87.6", "n/a")),
        ("f2.csv", 2, GOOD.replace("2022-05-01 10:00:00", "2022/07/14 08:15:42")),
        ("f2.csv", 3, GOOD.replace("A1", "  A2 ")),
    ]
    parsed = trip_files.parse_trip_lines(_lines_frame(spark, rows))
    by_line = {(r.file_name, r.line_no): r for r in parsed.collect()}
    assert ("f1.csv", 1) not in by_line and ("f1.csv", 3) not in by_line and ("f1.csv", 4) not in by_line
    good = by_line[("f1.csv", 2)]
    assert good.reason is None
    assert good.start_station_name == "Dock, North"
    assert good.end_station_name == 'The "Loop"'
    assert good.end_lat is None and good.start_lat == 41.9
    assert good.started_at == dt.datetime(2022, 5, 1, 10, 0)
    empty_id = by_line[("f1.csv", 5)]
    assert empty_id.reason is None and empty_id.ride_id is None and empty_id.ended_at is None
    assert by_line[("f1.csv", 6)].reason == "bad timestamp in ended_at"
    assert by_line[("f1.csv", 7)].reason == "bad coordinate in start_lat"
    assert by_line[("f1.csv", 8)].reason == "expected 13 fields, found 14"
    assert by_line[("f1.csv", 9)].reason == "bad coordinate in start_lat"
    assert by_line[("f2.csv", 1)].reason == "bad coordinate in start_lng"
    assert by_line[("f2.csv", 2)].reason == "bad timestamp in started_at"
    assert by_line[("f2.csv", 3)].ride_id == "  A2 "
    assert by_line[("f1.csv", 6)].ride_id is None, "an invalid line gives no typed values"


def test_quotes_and_returns_inside_a_line(spark):
    bare = "A1,classic_bike,2022-05-01 10:00:00,,,,,,41.9,-87.6,,,"
    lines = {
        bare + 'mem"ber': 'mem"ber',  # all commas lie outside the stretch that the quote opens
        bare + '"a""b, c"': 'a"b, c',
        bare + '"a" b': '"a" b',
        bare + '"': '"',
        bare.replace("A1", 'A"1') + "member": None,
        bare.replace("10:00:00", "10:00:00\r") + "member": None,
        bare.replace("41.9", "41.9\n") + "member": None,
        "," * 200_000: None,
        bare + '"' * 200_001: '"' * 99_999 + '""',
    }
    rows = [("f.csv", i, line) for i, line in enumerate(lines)]
    parsed = trip_files.parse_trip_lines(_lines_frame(spark, rows)).select("line_no", "member_casual", "reason").collect()
    found = {r.line_no: (r.member_casual, r.reason) for r in parsed}
    for i, (line, want) in enumerate(list(lines.items())[:-1]):
        assert found[i][0] == want and (found[i][1] is None) == (want is not None), line[:60]
    assert found[4][1] == "unbalanced quotes" and found[5][1] == "bad timestamp in started_at"
    assert found[len(lines) - 1][1] is None


def test_rerun_loads_each_file_once(spark):
    rows = [("a.csv", 1, GOOD), ("a.csv", 2, GOOD), ("b.csv", 1, GOOD), ("c.csv", 1, "bad")]
    lines = _lines_frame(spark, rows)
    path = new_run_dir(spark, "loader-test")
    first = trip_files.load_trip_files(spark, lines.where("file_name = 'a.csv'"), path)
    assert first.count() == 2
    again = trip_files.load_trip_files(spark, lines, path)
    assert again.count() == 4
    assert trip_files.valid_rows(again).count() == 3
    assert trip_files.load_trip_files(spark, lines, path).count() == 4


def test_read_delivered_files(spark, tmp_path):
    (tmp_path / "202201-tripdata-0000.csv").write_text(HEADER + "\r\n" + GOOD + "\r\n\r\n", encoding="utf-8")
    lines = trip_files.read_delivered_files(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("202201-tripdata-0000.csv", 1, HEADER + "\r"),
        ("202201-tripdata-0000.csv", 2, GOOD + "\r"),
        ("202201-tripdata-0000.csv", 3, "\r"),
    ]


def test_delivered_files_are_read_in_blocks_with_line_numbers_of_the_whole_file(spark, tmp_path):
    texts = {"a.csv": [f"{i}," + "x" * (i % 50) for i in range(2000)], "b.csv": ["", "é", "", "y" * 9000, "last"], "c.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n" * (name == "a.csv"), encoding="utf-8")
    block_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = trip_files.read_delivered_files(spark, str(tmp_path))
        tasks = found.where("file_name = 'a.csv'").select(F.spark_partition_id()).distinct().count()
        got = sorted(rows_of(found))
        only_b = sorted(rows_of(found.where("file_name = 'b.csv'")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    want = [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)]
    assert got == want
    assert only_b == [r for r in want if r[0] == "b.csv"]
    assert tasks > 1
