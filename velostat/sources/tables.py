"""Readers of the trip tables stored as Parquet, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.schema import FEED_SCHEMA, STATION_REGISTRY_SCHEMA, TRIP_LINE_SCHEMA, TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records, one row per delivered ride."""
    return spark.read.schema(TRIP_SCHEMA).parquet(table_path(data_dir, "trips"))


def read_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ride messages, one row per delivered message."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "trip_feed"))


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text of the delivered trip files, one row per physical line."""
    return spark.read.schema(TRIP_LINE_SCHEMA).parquet(table_path(data_dir, "trip_lines"))


def read_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator's list of docks, one row per station id and change."""
    return spark.read.schema(STATION_REGISTRY_SCHEMA).parquet(table_path(data_dir, "station_registry"))
