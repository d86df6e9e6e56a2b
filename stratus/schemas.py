"""Column layouts of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The warehouse observation table: 37 columns in declared order.
OBSERVATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("job_id", T.StringType()),
    ("location_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("processed_at", T.TimestampNTZType()),
    ("coord_lon", T.DoubleType()),
    ("coord_lat", T.DoubleType()),
    ("weather_id", T.LongType()),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
    ("weather_icon", T.StringType()),
    ("temperature", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("temp_min", T.DoubleType()),
    ("temp_max", T.DoubleType()),
    ("pressure", T.LongType()),
    ("humidity", T.LongType()),
    ("sea_level", T.LongType()),
    ("grnd_level", T.LongType()),
    ("wind_speed", T.DoubleType()),
    ("wind_deg", T.LongType()),
    ("wind_gust", T.DoubleType()),
    ("visibility", T.LongType()),
    ("clouds_all", T.LongType()),
    ("dt", T.LongType()),
    ("api_timestamp", T.TimestampNTZType()),
    ("timezone", T.LongType()),
    ("city_id", T.LongType()),
    ("city_name", T.StringType()),
    ("country", T.StringType()),
    ("sunrise", T.TimestampNTZType()),
    ("sunset", T.TimestampNTZType()),
    ("sys_type", T.LongType()),
    ("sys_id", T.LongType()),
    ("base", T.StringType()),
    ("cod", T.LongType()),
    ("raw_response", T.StringType()),
]

OBSERVATION_COLUMNS: list[str] = [name for name, _ in OBSERVATION_FIELDS]
OBSERVATION_SCHEMA = T.StructType([T.StructField(n, t, n != "job_id") for n, t in OBSERVATION_FIELDS])

# Timestamp columns that the lake stores as text.
LAKE_TIMESTAMP_COLUMNS = ["processed_at", "api_timestamp", "sunrise", "sunset"]

# The staging store keeps the worker that produced a document right after the coordinates.
STAGED_COLUMNS: list[str] = (
    ["_id"] + OBSERVATION_COLUMNS[:4] + ["worker_id"] + OBSERVATION_COLUMNS[4:]
)
STAGED_FIELDS: list[tuple[str, T.DataType]] = (
    [("_id", T.StringType())] + OBSERVATION_FIELDS[:4] + [("worker_id", T.LongType())] + OBSERVATION_FIELDS[4:]
)
STAGED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGED_FIELDS])

# A staging document as a collection run produces it (no store id yet).
COLLECTED_FIELDS = STAGED_FIELDS[1:]
COLLECTED_COLUMNS = [n for n, _ in COLLECTED_FIELDS]

# The same fields in the order a flattened reply record lists them (processed_at, then worker_id).
RECORD_COLUMNS = OBSERVATION_COLUMNS[:5] + ["worker_id"] + OBSERVATION_COLUMNS[5:]

# Lake rows: file identity and the export partition, then the observation columns with
# timestamps printed as text.
LAKE_FILE_FIELDS: list[tuple[str, T.DataType]] = [
    ("file_path", T.StringType()),
    ("file_size", T.LongType()),
    ("file_modification_time", T.TimestampNTZType()),
]
FILE_KEY = [n for n, _ in LAKE_FILE_FIELDS]
PARTITION_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
]

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType(), True),
        T.StructField("location_name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("exec_time", T.TimestampNTZType(), True),
        T.StructField("worker_id", T.IntegerType(), True),
        T.StructField("attempts", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

JOB_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType(), True),
        T.StructField("location_name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("exec_time", T.TimestampNTZType(), True),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("job_id", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("logged_at", T.TimestampNTZType(), False),
    ]
)

LOADED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("file_size", T.LongType(), True),
        T.StructField("file_modification_time", T.TimestampNTZType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

GAUGE_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("instance", T.StringType(), True),
        T.StructField("metric", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)

# Job stages recorded in the ledger, in lifecycle order.
JOB_STAGES = ["requested", "staged", "exported", "purged", "fetch_failed", "export_failed"]

# Backlogs the monitoring gauges show, as (gauge name, job stage).
BACKLOG_GAUGES = [
    ("queue_requested", "requested"),
    ("queue_upload", "staged"),
    ("queue_delete", "exported"),
    ("queue_upload_failed", "export_failed"),
]


def lake_schema() -> T.StructType:
    """Schema of exported lake rows as stored: file columns, partition, text timestamps."""
    text_cols = set(LAKE_TIMESTAMP_COLUMNS) | {"pressure", "humidity"}
    fields = [T.StructField(n, t, True) for n, t in LAKE_FILE_FIELDS + PARTITION_FIELDS]
    for name, typ in OBSERVATION_FIELDS:
        fields.append(T.StructField(name, T.StringType() if name in text_cols else typ, True))
    return T.StructType(fields)
