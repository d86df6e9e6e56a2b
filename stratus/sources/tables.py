"""Read the engine's Parquet tables from a folder holding one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratus import schemas


# Declared layouts of the tables that jobs start from.
SCHEMAS = {
    "readings": schemas.OBSERVATION_SCHEMA,
    "responses": schemas.RESPONSE_SCHEMA,
    "staged": schemas.STAGED_SCHEMA,
    "ledger": schemas.LEDGER_SCHEMA,
    "loaded_files": schemas.LOADED_FILES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the reader skips footer inference and checks types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings", schemas.OBSERVATION_SCHEMA)


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses", schemas.RESPONSE_SCHEMA)


def staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged", schemas.STAGED_SCHEMA)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger", schemas.LEDGER_SCHEMA)


def lake_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_rows", schemas.lake_schema())


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loaded_files", schemas.LOADED_FILES_SCHEMA)


def gauges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gauges", schemas.GAUGE_SCHEMA)


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations", schemas.LOCATION_SCHEMA)


def column_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "column_specs")
