"""Jobs over a data folder holding ``trips.parquet``, ``trip_feed.parquet`` and
``trip_lines.parquet``. Each takes ``(spark, data_dir)`` and returns a lazy
DataFrame; jobs that must store a table write it under the session's shared
checkpoint folder, in a folder of their own for the run, and return the
stored table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from velostat.operators import bike_moves, campaign, cleaning, contrast, feed, fleet, history, nearest, quality, refresh, reports, restated, station_trends, stations, usage
from velostat.operators.cube import ride_count_cube as _cube
from velostat.operators.cube import ride_keys
from velostat.operators.cube import write_cube
from velostat.plans import catalog
from velostat.plans.io import write_and_read
from velostat.schema import CLEAN_SCHEMA, TRIP_COLUMNS
from velostat.session import new_run_dir, next_version
from velostat.sources import report_csv, trip_files
from velostat.sources.tables import read_station_registry, read_trip_feed, read_trip_lines, read_trips, table_path
from velostat.streaming import feed_streams


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir)


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rides projected onto the report keys, weight 1 each."""
    return ride_keys(cleaning.clean(_raw(spark, data_dir)))


# Cleaning and stored tables


def clean_trips(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean the raw trips and store them partitioned by season; return the stored table.

    Given a table's folder, a rerun replaces its rows: it adds a new version
    there, and ``complete_versions`` names the current one last.
    """
    path = next_version(spark, table or new_run_dir(spark, "clean_trips"))
    cleaning.write_clean(cleaning.clean(_raw(spark, data_dir)), path)
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return stored.select(*CLEAN_SCHEMA.fieldNames())


def ride_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rides per cube key combination and store the cube."""
    cube = _cube(cleaning.clean(_raw(spark, data_dir)))
    path = new_run_dir(spark, "ride_count_cube")
    write_cube(cube, path)
    return spark.read.schema(cube.schema).parquet(path)


def audit_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every audit check in one job and store the result table."""
    return write_and_read(spark, quality.audit(_raw(spark, data_dir)), new_run_dir(spark, "audit_trips"))


def dedup_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each feed message once, at its first arrival, and store the result."""
    out = feed.dedup_messages(read_trip_feed(spark, data_dir))
    return write_and_read(spark, out, new_run_dir(spark, "dedup_trip_feed"))


def upsert_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the trips and store the merged trip table."""
    merged = feed.upsert_feed(_raw(spark, data_dir), read_trip_feed(spark, data_dir))
    return write_and_read(spark, merged, new_run_dir(spark, "upsert_trip_feed"))


def approx_distinct_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_ride_ids(_raw(spark, data_dir))


# Audit of the raw table


def preview_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview(_raw(spark, data_dir), 50).select(*TRIP_COLUMNS)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duration_histogram(_raw(spark, data_dir))


def duration_in_range_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duration_in_range_share(_raw(spark, data_dir))


def duration_histogram_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duration_histogram(_raw(spark, data_dir), only_in_range=True)


def null_ride_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_ride_id_count(_raw(spark, data_dir))


def duplicate_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(_raw(spark, data_dir), "ride_id")


def ride_id_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ride_id_length_histogram(_raw(spark, data_dir))


def missing_cells_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_cells_total(_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_raw(spark, data_dir))


def null_profile_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile_view(_raw(spark, data_dir))


def null_profile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile_share(_raw(spark, data_dir))


def missing_station_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_station_share(_raw(spark, data_dir))


def midnight_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.midnight_rides(_raw(spark, data_dir))


def valid_date_range_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.valid_date_range_share(_raw(spark, data_dir))


def ordered_timestamps_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ordered_timestamps_share(_raw(spark, data_dir))


def inverted_timestamps_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.inverted_timestamps_count(_raw(spark, data_dir))


# Reports on the clean table


def rides_by_year_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_year_user(_keyed(spark, data_dir))


def rides_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_season(_keyed(spark, data_dir))


def rides_by_season_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_season_user(_keyed(spark, data_dir))


def rides_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_month(_keyed(spark, data_dir))


def rides_by_month_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_month_user(_keyed(spark, data_dir))


def rides_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_dow(_keyed(spark, data_dir))


def rides_by_dow_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_dow_season(_keyed(spark, data_dir))


def busiest_dow_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_dow(_keyed(spark, data_dir), "Winter")


def busiest_dow_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_dow(_keyed(spark, data_dir), "Spring")


def busiest_dow_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_dow(_keyed(spark, data_dir), "Summer")


def busiest_dow_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_dow(_keyed(spark, data_dir), "Fall")


def rides_by_dow_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_dow_user(_keyed(spark, data_dir))


def rides_by_dow_user_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_dow_user_season(_keyed(spark, data_dir), "Winter")


def rides_by_dow_user_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_dow_user_season(_keyed(spark, data_dir), "Spring")


def rides_by_dow_user_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_dow_user_season(_keyed(spark, data_dir), "Summer")


def rides_by_dow_user_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rides_by_dow_user_season(_keyed(spark, data_dir), "Fall")


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.length_histogram(_keyed(spark, data_dir))


def length_histogram_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.length_histogram(_keyed(spark, data_dir), "Winter")


def length_histogram_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.length_histogram(_keyed(spark, data_dir), "Spring")


def length_histogram_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.length_histogram(_keyed(spark, data_dir), "Summer")


def length_histogram_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.length_histogram(_keyed(spark, data_dir), "Fall")


def mode_length_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_length_by_month(_keyed(spark, data_dir))


def mode_length_by_dow_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_length_by_dow(_keyed(spark, data_dir), "Winter")


def mode_length_by_dow_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_length_by_dow(_keyed(spark, data_dir), "Spring")


def mode_length_by_dow_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_length_by_dow(_keyed(spark, data_dir), "Summer")


def mode_length_by_dow_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_length_by_dow(_keyed(spark, data_dir), "Fall")


def avg_length_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_length_by_user(_keyed(spark, data_dir))


def avg_length_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_length_by_season(_keyed(spark, data_dir))


def avg_length_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_length_by_month(_keyed(spark, data_dir))


def avg_length_by_dow_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_length_by_dow(_keyed(spark, data_dir), "Winter")


def avg_length_by_dow_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_length_by_dow(_keyed(spark, data_dir), "Spring")


def avg_length_by_dow_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_length_by_dow(_keyed(spark, data_dir), "Summer")


def avg_length_by_dow_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_length_by_dow(_keyed(spark, data_dir), "Fall")


def bike_types_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bike_types_by_year(_keyed(spark, data_dir))


def bike_types_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bike_types_by_season(_keyed(spark, data_dir))


def bike_types_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bike_types_by_month(_keyed(spark, data_dir))


def hours_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hours_total(_keyed(spark, data_dir))


def hours_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hours_by_season(_keyed(spark, data_dir))


def hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hours_by_month(_keyed(spark, data_dir))


def hours_by_dow_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hours_by_dow(_keyed(spark, data_dir), "Winter")


def hours_by_dow_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hours_by_dow(_keyed(spark, data_dir), "Spring")


def hours_by_dow_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hours_by_dow(_keyed(spark, data_dir), "Summer")


def hours_by_dow_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hours_by_dow(_keyed(spark, data_dir), "Fall")


# Stations, hours and distances of the clean rides


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(_raw(spark, data_dir))


def station_rides_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per start station and rider type, busiest station first."""
    return usage.station_rides_by_user(_clean(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rides ending at their start station, per month and rider type."""
    return usage.round_trip_share(_clean(spark, data_dir))


def hourly_rides_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per weekday and start hour, member and casual side by side."""
    return usage.hourly_rides_by_user(_clean(spark, data_dir))


def ride_distance_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line ride distance per rider type and bike type."""
    return usage.ride_distance_by_user(_clean(spark, data_dir))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station id seen in the raw trips, with its usual name and coordinates."""
    return stations.station_directory(_raw(spark, data_dir))


def length_quartiles_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of ride minutes per rider type."""
    return reports.length_quartiles_by_user(_keyed(spark, data_dir))


def resolve_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which station ids mean the same station after renaming and renumbering."""
    return stations.resolve_stations(_raw(spark, data_dir), read_station_registry(spark, data_dir))


def casual_commute_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of casual rides that start on weekdays in commuting hours, per month."""
    return usage.casual_commute_share(_clean(spark, data_dir))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most bikes out at the same time in each hour."""
    return fleet.peak_bikes_in_use(_clean(spark, data_dir))


def station_dock_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docks needed and present per station and day."""
    return fleet.station_dock_demand(_clean(spark, data_dir), read_station_registry(spark, data_dir))


def campaign_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stations where a membership campaign reaches the most casual rides."""
    return campaign.campaign_stations(_clean(spark, data_dir), read_station_registry(spark, data_dir))


def score_member_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a member rode, for each later ride, by how members rode before."""
    return campaign.score_member_likeness(_clean(spark, data_dir))


def rider_groups_that_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 groups of rides, by season, weekday, hour, bike, length and station, in which casual riders stand out most."""
    return contrast.rider_groups_that_differ(_clean(spark, data_dir))


def matched_length_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer casual riders ride than members do under like conditions, per season."""
    return contrast.matched_length_difference(_clean(spark, data_dir))


def average_length_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95% interval for every figure of the average-length reports."""
    return contrast.average_length_intervals(_clean(spark, data_dir))


def station_use_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each station had a steady share of all rides, to see when its use changed for good."""
    return station_trends.station_use_changes(_clean(spark, data_dir))


def station_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per station and day of the last quarter beside those forecast a week before."""
    return station_trends.station_day_forecast(_clean(spark, data_dir))


def nearest_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest open stations for every ride that began away from a dock."""
    return nearest.nearest_docks(_clean(spark, data_dir), read_station_registry(spark, data_dir))


def nightly_bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bikes to carry between stations each night, so that all get theirs back over nearly the least distance."""
    return bike_moves.nightly_bike_moves(_clean(spark, data_dir), read_station_registry(spark, data_dir))


def preview_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the message feed would change in the trips, ride by ride."""
    return feed.preview_changes(_raw(spark, data_dir), read_trip_feed(spark, data_dir))


# Delivered trip files


def load_trip_files(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Parse the delivered trip lines into typed raw rows, quarantining invalid lines.

    Given a table's folder, only files that it doesn't have yet are loaded.
    """
    path = table or new_run_dir(spark, "load_trip_files")
    return trip_files.valid_rows(trip_files.load_trip_files(spark, read_trip_lines(spark, data_dir), path))


# Streams over the message feed. Each keeps its table and its progress in one folder; given the folder of an
# earlier run, it goes on from there.


def _feed_as_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A file stream reads a folder or a glob; this glob names the one feed file.
    return feed_streams.read_feed_stream(spark, table_path(data_dir, "trip_feed").rstrip("t") + "[t]")


def stream_dedup_trip_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Deduplicate the feed as a stream into a stored table; return the table."""
    run = folder or new_run_dir(spark, "stream_dedup_trip_feed")
    query = feed_streams.start_dedup(_feed_as_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return feed_streams.read_dedup(spark, f"{run}/table")


def stream_trip_feed_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the feed to a stored copy of the trips as a stream; return the current table."""
    run = folder or new_run_dir(spark, "stream_trip_feed_upsert")
    feed_streams.init_trip_table(spark, _raw(spark, data_dir), f"{run}/table")
    query = feed_streams.start_upsert(_feed_as_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return feed_streams.read_trip_table(spark, f"{run}/table")


def stream_rides_by_day_user(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep running counts of finished feed rides per start date and rider type."""
    run = folder or new_run_dir(spark, "stream_rides_by_day_user")
    query = feed_streams.start_rides_by_day(
        _feed_as_stream(spark, data_dir), f"{run}/changes", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return feed_streams.read_rides_by_day(spark, f"{run}/changes")


def stream_overdue_rides(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep a live list of bikes that were taken out and not brought back within an hour."""
    run = folder or new_run_dir(spark, "stream_overdue_rides")
    feed_streams.start_overdue(_feed_as_stream(spark, data_dir), run, f"{run}/checkpoint").awaitTermination()
    return feed_streams.read_overdue(spark, run)


def refresh_clean_trips(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the stored clean table up to date with the delivered files and the feed; make it first if need be."""
    table = folder or new_run_dir(spark, "refresh_clean_trips")
    refresh.start_clean_table(spark, table, _raw(spark, data_dir))
    refresh.refresh_clean_table(spark, table, read_trip_lines(spark, data_dir), read_trip_feed(spark, data_dir))
    return refresh.read_clean_table(spark, table)


def trip_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep every version of each ride with the time it was known; given the folder of an earlier run, go on from there."""
    table = folder or new_run_dir(spark, "trip_history")
    history.write_history(spark, table, _raw(spark, data_dir), read_trip_feed(spark, data_dir))
    return history.read_history(spark, table)


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published figure that changes once late trip files and feed messages are taken in."""
    return restated.restated_figures(_clean(spark, data_dir), refresh_clean_trips(spark, data_dir), catalog.REPORTS)


# Report export


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 43 reports as CSV files from one stored ride-count cube.

    The trips are scanned once, to build the cube; every report then reads the
    cube, a table of at most a few tens of thousands of rows a year, and one
    job writes all the files. The report plans are built on a few threads at
    once, since each is many small calls into Spark. Returns one row per
    report: its name, its CSV file and the data rows in the file.
    """
    run = new_run_dir(spark, "export_reports")
    cube_path = f"{run}/cube"
    cube = _cube(cleaning.clean(_raw(spark, data_dir)))
    write_cube(cube, cube_path)
    stored = spark.read.schema(cube.schema).parquet(cube_path)
    reports_path = f"{run}/reports"
    with ThreadPoolExecutor(report_csv.PLAN_THREADS) as pool:
        plans = dict(zip(catalog.REPORTS, pool.map(lambda report: report(stored), catalog.REPORTS.values())))
    report_csv.export_reports(plans, reports_path)
    return report_csv.written_files(spark, reports_path)
