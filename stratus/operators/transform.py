"""Reply flattening, reply quarantine, export formatting and type conformance.

Everything here is a single projection or filter over the input, so Spark fuses it into the
scan's generated code; no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas
from stratus.functions.partitioning import spread
from stratus.functions.text import convert_to
from stratus.functions.time import epoch_seconds_to_ts

# Where each flattened field lives in a reply, and its type.
REPLY_PATHS: list[tuple[str, str, T.DataType]] = [
    ("coord_lon", "$.coord.lon", T.DoubleType()),
    ("coord_lat", "$.coord.lat", T.DoubleType()),
    ("weather_id", "$.weather[0].id", T.LongType()),
    ("weather_main", "$.weather[0].main", T.StringType()),
    ("weather_description", "$.weather[0].description", T.StringType()),
    ("weather_icon", "$.weather[0].icon", T.StringType()),
    ("temperature", "$.main.temp", T.DoubleType()),
    ("feels_like", "$.main.feels_like", T.DoubleType()),
    ("temp_min", "$.main.temp_min", T.DoubleType()),
    ("temp_max", "$.main.temp_max", T.DoubleType()),
    ("pressure", "$.main.pressure", T.LongType()),
    ("humidity", "$.main.humidity", T.LongType()),
    ("sea_level", "$.main.sea_level", T.LongType()),
    ("grnd_level", "$.main.grnd_level", T.LongType()),
    ("wind_speed", "$.wind.speed", T.DoubleType()),
    ("wind_deg", "$.wind.deg", T.LongType()),
    ("wind_gust", "$.wind.gust", T.DoubleType()),
    ("visibility", "$.visibility", T.LongType()),
    ("clouds_all", "$.clouds.all", T.LongType()),
    ("dt", "$.dt", T.LongType()),
    ("timezone", "$.timezone", T.LongType()),
    ("city_id", "$.id", T.LongType()),
    ("city_name", "$.name", T.StringType()),
    ("country", "$.sys.country", T.StringType()),
    ("sunrise", "$.sys.sunrise", T.LongType()),
    ("sunset", "$.sys.sunset", T.LongType()),
    ("sys_type", "$.sys.type", T.LongType()),
    ("sys_id", "$.sys.id", T.LongType()),
    ("base", "$.base", T.StringType()),
    ("cod", "$.cod", T.LongType()),
]

_OBJECT_TEXT = r"^\s*\{"


def _reply_value(v: Column, path: str, typ: T.DataType) -> Column:
    """A reply field; numbers may be numeric text but not booleans, integers drop fractions toward zero."""
    text = F.try_variant_get(v, path, "string")
    if isinstance(typ, T.StringType):
        return text
    return text.try_cast("decimal(38,18)").try_cast(typ) if isinstance(typ, T.LongType) else text.try_cast(typ)


def with_parsed_reply(df: DataFrame, body: str) -> DataFrame:
    """Add ``__v``: the reply in column ``body`` as VARIANT when it is one JSON object, else NULL.

    The parser ignores what follows a complete value, so the body is parsed as the first of two
    array items: text after the object breaks the array or moves its second item. Each step sits in a
    one-element explode: nothing that uses its result can be merged with it and repeat the work.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(",1]")))
    df = spread(df).select("*", F.explode(F.array(pair)).alias("__pair"))
    alone = (F.try_variant_get("__pair", "$[1]", "string") == "1") & F.try_variant_get("__pair", "$[2]", "variant").isNull()
    reply = F.when(F.col(body).rlike(_OBJECT_TEXT) & alone, F.try_variant_get("__pair", "$[0]", "variant"))
    return df.select("*", F.explode(F.array(reply)).alias("__v")).drop("__pair")


def _cod_text() -> Column:
    return F.try_variant_get(F.col("__v"), "$.cod", "string")


def reply_accepted() -> Column:
    """Whether the service answered a parsed reply with data: ``cod`` is absent or 200, as number or text."""
    return _cod_text().isNull() | F.coalesce(_cod_text().try_cast("double") == F.lit(200.0), F.lit(False))


def with_reply_status(responses: DataFrame) -> DataFrame:
    """Add ``__v`` (parsed reply), ``usable`` and the first failing ``reason`` with ``cod_text``.

    A reply is usable when the fetch had no error, the body is one JSON object and ``cod`` is
    absent or 200.
    """
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("fetch_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("__v").isNull(), F.lit("bad_json"))
        .when(~reply_accepted(), F.lit("bad_cod"))
    )
    return (
        with_parsed_reply(responses, "body").withColumn("reason", reason)
        .withColumn("cod_text", F.when(F.col("reason") == "bad_cod", _cod_text()))
        .withColumn("usable", F.col("reason").isNull())
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    return with_reply_status(responses).where(F.col("usable"))


def _processed_at(processed_at: datetime | str | Column) -> Column:
    if isinstance(processed_at, Column):
        return processed_at
    return F.lit(str(processed_at)).try_cast(T.TimestampNTZType())


def reply_fields() -> dict[str, Column]:
    """The observation columns that a parsed reply ``__v`` fills, by name."""
    fields = {name: _reply_value(F.col("__v"), path, typ) for name, path, typ in REPLY_PATHS}
    fields["api_timestamp"] = epoch_seconds_to_ts(fields["dt"])
    return fields | {name: epoch_seconds_to_ts(fields[name]) for name in ("sunrise", "sunset")}


def observation_columns(processed_at: datetime | str | Column) -> list[Column]:
    """The flat record's columns, computed from a status frame's parsed reply ``__v``."""
    fields = reply_fields()
    cols = [
        F.col("job_id"),
        F.col("location_name"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("lon").cast("double").alias("longitude"),
        _processed_at(processed_at).alias("processed_at"),
        F.col("worker_id").cast("bigint").alias("worker_id"),
    ]
    cols += [fields[name].alias(name) for name in schemas.OBSERVATION_COLUMNS[5:-1]]
    cols.append(F.col("body").alias("raw_response"))
    return cols


def flatten_observations(
    responses: DataFrame, processed_at: datetime | str | Column, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One flat, typed observation record per usable reply, repeats kept.

    Missing keys, JSON nulls and non-object parents give NULL; only the first ``weather`` item
    is read; epoch seconds become UTC timestamps with 0 as NULL while ``dt`` keeps 0; the whole
    reply stays in ``raw_response``. Response columns named in ``keep`` are carried in front.
    """
    df = usable_responses(responses)
    return df.select(*[F.col(c) for c in keep], *observation_columns(processed_at))


def classify_responses(responses: DataFrame, processed_at: datetime | str | Column) -> DataFrame:
    """Every fetch result with its outcome and, when usable, its flat record; parsed once.

    Columns: ``fetched_at``, ``usable``, ``reason``, ``cod_text``, ``error``, then the record columns
    (NULL fields for unusable rows, which keep job_id, location_name and worker_id).
    """
    df = with_reply_status(responses)
    return df.select("fetched_at", "usable", "reason", "cod_text", "error", *observation_columns(processed_at))


def failed_fetches(classified: DataFrame) -> DataFrame:
    """Quarantine rows as stored: the reason plus the fetch's error text and reply body."""
    return classified.where(~F.col("usable")).select(
        "job_id", "location_name", "worker_id", "fetched_at", "reason", "cod_text", "error",
        F.col("raw_response").alias("body"),
    )


def reply_quarantine(responses: DataFrame) -> DataFrame:
    """Fetch results that cannot become observations, each with the first failing reason."""
    return (
        with_reply_status(responses)
        .where(~F.col("usable"))
        .select("job_id", "location_name", "fetched_at", "reason", "cod_text")
    )


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop the store id and the worker id, when present, before export."""
    return df.drop(*[c for c in ("_id", "worker_id") if c in df.columns])


def format_timestamps(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Print timestamp columns as ``yyyy-MM-dd HH:mm:ss.SSS`` text, milliseconds truncated.

    Unparseable text and NULL give NULL; absent columns are skipped.
    """
    columns = columns if columns is not None else schemas.LAKE_TIMESTAMP_COLUMNS
    out = df
    for c in columns:
        if c in df.columns:
            out = out.withColumn(
                c, F.date_format(F.col(c).try_cast(T.TimestampNTZType()), "yyyy-MM-dd HH:mm:ss.SSS")
            )
    return out


def _lookup(df: DataFrame) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in df.schema.fields}


def conform_by_name(df: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by case-insensitive name, converted strictly.

    Missing columns are NULL; extra columns are dropped except those named in ``keep``. Also
    adds ``reject_column`` and ``bad_value``: the first column, in schema order, whose non-NULL
    value does not convert (``job_id`` first when it is NULL), and that value as text.
    """
    src = _lookup(df)
    converted, checks = [], []
    key = schema.fields[0].name
    key_src = src.get(key.lower())
    key_col = F.col(f"`{key_src.name}`") if key_src else F.lit(None)
    reason = F.when(key_col.isNull(), F.lit(key))
    bad = F.when(key_col.isNull(), F.lit(None).cast("string"))
    for field in schema.fields:
        s = src.get(field.name.lower())
        if s is None:
            converted.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.col(f"`{s.name}`")
        conv = convert_to(raw, s.dataType, field.dataType)
        converted.append(conv.alias(field.name))
        if s.dataType != field.dataType:
            failed = raw.isNotNull() & conv.isNull()
            reason = reason.when(failed, F.lit(field.name))
            bad = bad.when(failed, raw.cast("string"))
    extra = [F.col(f"`{c}`") for c in (keep or []) if c in df.columns]
    return df.select(*extra, *converted, reason.alias("reject_column"), bad.alias("bad_value"))


def split_rejects(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a :func:`conform_by_name` result into accepted rows and rejected rows."""
    good = conformed.where(F.col("reject_column").isNull()).drop("reject_column", "bad_value")
    bad = conformed.where(F.col("reject_column").isNotNull())
    return good, bad
