"""Declared schemas of the trip tables. Schemas are never inferred."""

from pyspark.sql import types as T

# The 13 columns of a raw trip record, in the order of the delivered files.
TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

TIMESTAMP_COLUMNS = ["started_at", "ended_at"]
COORDINATE_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]

_TRIP_TYPES = {
    "started_at": T.TimestampNTZType(),
    "ended_at": T.TimestampNTZType(),
    "start_lat": T.DoubleType(),
    "start_lng": T.DoubleType(),
    "end_lat": T.DoubleType(),
    "end_lng": T.DoubleType(),
}

TRIP_SCHEMA = T.StructType(
    [T.StructField(c, _TRIP_TYPES.get(c, T.StringType()), True) for c in TRIP_COLUMNS]
)

CLEAN_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [
        T.StructField("duration_ride", T.IntegerType(), True),
        T.StructField("season", T.StringType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("event", T.StringType(), True),
    ]
    + TRIP_SCHEMA.fields
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

STATION_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), True),
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("station_name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lng", T.DoubleType(), True),
        T.StructField("capacity", T.LongType(), True),
    ]
)

TRIP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
