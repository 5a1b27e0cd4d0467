"""The report export: 43 CSV files, each holding its report in order, from one cube."""

from __future__ import annotations

from decimal import Decimal

import pytest

from velostat.operators.cleaning import clean
from velostat.operators.cube import ride_keys
from velostat.plans import catalog, jobs
from velostat.sources.report_csv import _scale_of, read_report
from velostat.sources.tables import read_trips


def _as_text(value, name):
    if value is None:
        return None
    if isinstance(value, float):
        return str(Decimal(repr(value)).quantize(Decimal(1).scaleb(-_scale_of(name))))
    return str(value)


@pytest.fixture(scope="module")
def manifest(spark, root):
    return {r.report: r for r in jobs.export_reports(spark, f"{root}/sf0.01").collect()}


def test_export_writes_every_report_in_order(spark, root, manifest):
    data_dir = f"{root}/sf0.01"
    assert sorted(manifest) == sorted(catalog.REPORTS)
    keyed = ride_keys(clean(read_trips(spark, data_dir)))
    for name, report in catalog.REPORTS.items():
        direct = report(keyed)
        want = [tuple(_as_text(v, c) for v, c in zip(row, direct.columns)) for row in direct.collect()]
        written = read_report(spark, manifest[name].file.rsplit("/", 1)[0])
        assert written.columns == direct.columns, name
        assert [tuple(r) for r in written.collect()] == want, name
        assert manifest[name].rows == len(want)


def test_labels_keep_their_padding(manifest):
    with open(manifest["rides_by_month"].file.replace("file:", ""), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "month,count,percentage"
    assert lines[1].startswith("January  ,")
    assert any(line.startswith("May      ,") for line in lines)
