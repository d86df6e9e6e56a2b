"""Location lists: headed CSV files of ``name, lat, lon``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import LOCATION_SCHEMA


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed location list with an explicit schema, binding columns by position.

    The header's names are not used, so ``name,lat,lon`` and ``name,lat,long`` read the same.
    Names are kept verbatim (no trimming); CRLF and LF line ends both work.
    """
    return (
        spark.read.schema(LOCATION_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_locations(df: DataFrame, path: str, lon_header: str = "lon", line_sep: str = "\r\n") -> None:
    """Write a location list as one headed UTF-8 CSV file set, names verbatim."""
    (
        df.select("name", "lat", df["lon"].alias(lon_header))
        .write.option("header", "true")
        .option("lineSep", line_sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )
