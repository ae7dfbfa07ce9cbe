"""Network block and place files as published by country IP databases.

Both are RFC 4180 CSV with a header row: fields may be quoted, a quote inside
a quoted field is doubled, and a quoted field may hold commas. Types are
fixed, never inferred; a value that does not fit its type becomes NULL rather
than failing the load (the CSV reader runs in permissive mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.tables import GEO_BLOCKS, GEO_PLACES, SCHEMAS, geo_blocks, geo_places


def _read(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(path)
    )


def read_country_blocks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Block file: network, geoname_id, registered and represented ids, proxy and satellite flags."""
    return _read(spark, path, SCHEMAS[GEO_BLOCKS])


def read_country_locations(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Place file: geoname_id, locale, continent code and name, country code and name, EU flag."""
    return _read(spark, path, SCHEMAS[GEO_PLACES])


def blocks(spark: SparkSession, data_dir: str, files: str | list[str] | None = None) -> DataFrame:
    """Network blocks from published CSV files if given, else from the data folder."""
    return read_country_blocks(spark, files) if files else geo_blocks(spark, data_dir)


def places(spark: SparkSession, data_dir: str, files: str | list[str] | None = None) -> DataFrame:
    """Places from published CSV files if given, else from the data folder."""
    return read_country_locations(spark, files) if files else geo_places(spark, data_dir)
