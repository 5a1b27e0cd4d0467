"""The 43 reports by name, each a function of a keyed frame (see ``operators.reports``)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from velostat.functions.exprs import SEASONS
from velostat.operators import reports

Report = Callable[[DataFrame], DataFrame]


def _seasonal(prefix: str, fn, suffix: str = "") -> dict[str, Report]:
    return {f"{prefix}{s.lower()}{suffix}": partial(fn, season=s) for s in SEASONS}


REPORTS: dict[str, Report] = {
    "rides_by_year_user": reports.rides_by_year_user,
    "rides_by_season": reports.rides_by_season,
    "rides_by_season_user": reports.rides_by_season_user,
    "rides_by_month": reports.rides_by_month,
    "rides_by_month_user": reports.rides_by_month_user,
    "rides_by_dow": reports.rides_by_dow,
    "rides_by_dow_season": reports.rides_by_dow_season,
    **_seasonal("busiest_dow_", reports.busiest_dow),
    "rides_by_dow_user": reports.rides_by_dow_user,
    **_seasonal("rides_by_dow_user_", reports.rides_by_dow_user_season),
    "length_histogram": reports.length_histogram,
    **_seasonal("length_histogram_", reports.length_histogram),
    "mode_length_by_month": reports.mode_length_by_month,
    **_seasonal("mode_length_by_dow_", reports.mode_length_by_dow),
    "avg_length_by_user": reports.avg_length_by_user,
    "avg_length_by_season": reports.avg_length_by_season,
    "avg_length_by_month": reports.avg_length_by_month,
    **_seasonal("avg_length_by_dow_", reports.avg_length_by_dow),
    "bike_types_by_year": reports.bike_types_by_year,
    "bike_types_by_season": reports.bike_types_by_season,
    "bike_types_by_month": reports.bike_types_by_month,
    "hours_total": reports.hours_total,
    "hours_by_season": reports.hours_by_season,
    "hours_by_month": reports.hours_by_month,
    **_seasonal("hours_by_dow_", reports.hours_by_dow),
}
