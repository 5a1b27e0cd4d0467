"""Every job against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck, rows_of, same_multiset
from velostat.operators import cleaning_sql, feed_sql, fleet_sql, quality_sql, reports_sql, stations_sql, usage_sql
from velostat.plans import jobs

_SQL_MODULES = (quality_sql, reports_sql, cleaning_sql, feed_sql, usage_sql, stations_sql, fleet_sql)


def _reference(name: str) -> str:
    for mod in _SQL_MODULES:
        if hasattr(mod, name.upper()):
            return getattr(mod, name.upper())
    raise KeyError(name)


NAMES = [
    "clean_trips", "ride_count_cube", "audit_trips", "dedup_trip_feed", "upsert_trip_feed",
    "duration_histogram", "duration_in_range_share", "duration_histogram_in_range",
    "null_ride_id_count", "duplicate_ride_ids", "ride_id_length_histogram", "missing_cells_total",
    "null_profile", "null_profile_view", "null_profile_share", "missing_station_share",
    "midnight_rides", "valid_date_range_share", "ordered_timestamps_share",
    "inverted_timestamps_count",
    "rides_by_year_user", "rides_by_season", "rides_by_season_user", "rides_by_month",
    "rides_by_month_user", "rides_by_dow", "rides_by_dow_season",
    "busiest_dow_winter", "busiest_dow_spring", "busiest_dow_summer", "busiest_dow_fall",
    "rides_by_dow_user", "rides_by_dow_user_winter", "rides_by_dow_user_spring",
    "rides_by_dow_user_summer", "rides_by_dow_user_fall",
    "length_histogram", "length_histogram_winter", "length_histogram_spring",
    "length_histogram_summer", "length_histogram_fall",
    "mode_length_by_month", "mode_length_by_dow_winter", "mode_length_by_dow_spring",
    "mode_length_by_dow_summer", "mode_length_by_dow_fall",
    "avg_length_by_user", "avg_length_by_season", "avg_length_by_month",
    "avg_length_by_dow_winter", "avg_length_by_dow_spring", "avg_length_by_dow_summer",
    "avg_length_by_dow_fall",
    "bike_types_by_year", "bike_types_by_season", "bike_types_by_month",
    "hours_total", "hours_by_season", "hours_by_month",
    "hours_by_dow_winter", "hours_by_dow_spring", "hours_by_dow_summer", "hours_by_dow_fall",
    "station_rides_by_user", "round_trip_share", "hourly_rides_by_user", "ride_distance_by_user",
    "station_directory", "length_quartiles_by_user",
    "resolve_stations", "casual_commute_share", "peak_bikes_in_use", "station_dock_demand", "preview_feed_changes",
    "trip_history",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, root, folder, name):
    data_dir = f"{root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    want_rel = duck(data_dir).execute(_reference(name))
    want_cols = [d[0] for d in want_rel.description]
    want = want_rel.fetchall()
    assert got.columns == want_cols
    g = rows_of(got)
    assert len(g) == len(want)
    assert same_multiset(g, want)


STREAMS = {
    "stream_dedup_trip_feed": "DEDUP_TRIP_FEED",
    "stream_trip_feed_upsert": "UPSERT_TRIP_FEED",
    "stream_rides_by_day_user": "RIDES_BY_DAY_USER",
    "stream_overdue_rides": "STREAM_OVERDUE_RIDES",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_result_matches_reference_sql(spark, root, folder, name):
    data_dir = f"{root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    want_rel = duck(data_dir).execute(getattr(feed_sql, STREAMS[name]))
    want = want_rel.fetchall()
    assert got.columns == [d[0] for d in want_rel.description]
    assert same_multiset(rows_of(got), want)
