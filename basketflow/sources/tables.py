"""Project tables stored as Parquet under one data folder.

Every job takes the folder as an argument; a table ``name`` lives at
``<data_dir>/<name>.parquet``. Reads are lazy, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_LINES = "event_lines"
PURCHASE_RECORDS = "purchase_records"
GEO_BLOCKS = "geo_blocks"
GEO_PLACES = "geo_places"
PRODUCT_CATALOG = "product_catalog"
ATTACHED_PARTITIONS = "attached_partitions"
REPORT_SNAPSHOTS = "report_snapshots"
GEO_RELEASE_LINES = "geo_release_lines"
REPORT_VERSIONS = "report_versions"


# Fixed schemas: reading never infers types, and no job is spent reading footers.
SCHEMAS = {
    EVENT_LINES: "value STRING, file_path STRING, ingest_time TIMESTAMP_NTZ",
    PURCHASE_RECORDS: (
        "product_name STRING, product_price DECIMAL(18,2), purchase_date TIMESTAMP_NTZ, "
        "product_category STRING, client_ip STRING, date_tag STRING"
    ),
    GEO_BLOCKS: (
        "network STRING, geoname_id BIGINT, registered_country_geoname_id BIGINT, "
        "represented_country_geoname_id BIGINT, is_anonymous_proxy TINYINT, is_satellite_provider TINYINT"
    ),
    GEO_PLACES: (
        "geoname_id BIGINT, locale_code STRING, continent_code STRING, continent_name STRING, "
        "country_iso_code STRING, country_name STRING, is_in_european_union TINYINT"
    ),
    PRODUCT_CATALOG: "product_category STRING, product_name STRING",
    ATTACHED_PARTITIONS: "date_tag STRING, location STRING, attached_at TIMESTAMP_NTZ",
    REPORT_SNAPSHOTS: (
        "run_id BIGINT, engine STRING, report STRING, item STRING, measure DECIMAL(28,2), exported_at TIMESTAMP_NTZ"
    ),
    GEO_RELEASE_LINES: "file_name STRING, line_no BIGINT, value STRING",
    REPORT_VERSIONS: (
        "path STRING, report STRING, day STRING, version BIGINT, "
        "started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, size_bytes BIGINT"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text lines: value, file_path, ingest_time."""
    return read_table(spark, data_dir, EVENT_LINES)


def purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases loaded earlier by the lenient loader (unparsed fields are NULL)."""
    return read_table(spark, data_dir, PURCHASE_RECORDS)


def geo_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GEO_BLOCKS)


def geo_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GEO_PLACES)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_CATALOG)


def attached_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ATTACHED_PARTITIONS)


def report_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_SNAPSHOTS)


def geo_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of a newer release's block and place files: file_name, line_no, value."""
    return read_table(spark, data_dir, GEO_RELEASE_LINES)


def report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directories of stored report versions, with the times their writes began and ended."""
    return read_table(spark, data_dir, REPORT_VERSIONS)
