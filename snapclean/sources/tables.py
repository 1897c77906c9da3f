"""Stored tables of the raw zone, read as Parquet.

``base_dir`` holds one ``<name>.parquet`` per table:

* ``person_records`` - one row per record read from a snapshot data file;
* ``raw_files``      - listing of the raw zone, one row per stored object;
* ``api_pages``      - fetch log of paginated API calls, one row per page request;
* ``processed_people`` - cleaned rows written by earlier transform runs;
* ``reprocess_requests`` - requests to clean given snapshots again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapclean.functions.paths import snapshot_id_of, source_of, stamp_of

PERSON_RECORDS = "person_records"
RAW_FILES = "raw_files"
API_PAGES = "api_pages"
PROCESSED_PEOPLE = "processed_people"
REPROCESS_REQUESTS = "reprocess_requests"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(base_dir, name))


def with_snapshot(df: DataFrame, path_col: str = "file_path", source: bool = False) -> DataFrame:
    """Add ``snapshot_id`` and ``stamp`` (and ``source`` if asked) parsed from each row's data
    file path. Rows whose path is not a snapshot data file get null ids."""
    out = df.withColumn("snapshot_id", snapshot_id_of(F.col(path_col)))
    cols = {"stamp": stamp_of(F.col("snapshot_id"))}
    if source:
        cols["source"] = source_of(F.col("snapshot_id"))
    return out.withColumns(cols)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """``person_records`` with ``snapshot_id`` and ``stamp`` added."""
    return with_snapshot(read_table(spark, base_dir, PERSON_RECORDS))


def data_files(listing: DataFrame) -> DataFrame:
    """Snapshot data files of a raw-zone listing, with ``source``, ``snapshot_id`` and ``stamp``."""
    return with_snapshot(listing, "path", source=True).filter(F.col("snapshot_id").isNotNull())
