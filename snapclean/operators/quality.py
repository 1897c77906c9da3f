"""Data-quality reports over raw records: placeholders, frequent values, copies, name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapclean.functions.parsing import trim_ws
from snapclean.functions.text import row_digest
from snapclean.functions.paths import stamp_day
from snapclean.functions.rules import SENTINELS
from snapclean.operators.cleaning import RECORD_FIELDS
from snapclean.session import dealt

# Values that look like a placeholder once trimmed and lower-cased.
NEAR_SENTINELS = ("unknown", "n/a", "none", "")


def _is_near(c: Column) -> Column:
    """Not null, not an exact placeholder, but one after trimming and lower-casing."""
    return c.isNotNull() & ~c.isin(list(SENTINELS)) & F.lower(trim_ws(c)).isin(list(NEAR_SENTINELS))


def melt_fields(df: DataFrame, keep: list[str], fields=RECORD_FIELDS) -> DataFrame:
    """One row per input row and field: ``keep`` columns, ``field`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return df.select(*keep, F.inline(pairs))


def field_quality(records: DataFrame) -> DataFrame:
    """Per snapshot and field: rows, nulls, exact placeholders and near placeholders.

    One aggregation per snapshot computes all 8 x 3 counts (partial aggregation keeps the
    shuffle at one row per snapshot and task); the counts are unpivoted afterwards.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in RECORD_FIELDS:
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__null"),
            F.count_if(c.isin(list(SENTINELS))).alias(f"{f}__sentinel"),
            F.count_if(_is_near(c)).alias(f"{f}__near"),
        ]
    per_snap = records.filter(F.col("snapshot_id").isNotNull()).groupBy("snapshot_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__null").alias("n_null"),
                F.col(f"{f}__sentinel").alias("n_sentinel"),
                F.col(f"{f}__near").alias("n_near"),
            )
            for f in RECORD_FIELDS
        ]
    )
    return per_snap.select("snapshot_id", "n_rows", F.inline(rows)).select(
        "snapshot_id", "field", "n_rows", "n_null", "n_sentinel", "n_near"
    )


def field_drift(records: DataFrame, window_days: int = 7, min_history: int = 3) -> DataFrame:
    """Per source, field and snapshot day: the share of cells that are missing (null, exact or
    near placeholder), the mean share over the source's previous ``window_days`` days of that
    field, and the rise above it.

    An upstream change that starts leaving a field blank shows as a jump in ``rise``. The
    records are counted in one aggregation per source and day (partial aggregation, so a
    source holding most rows still shuffles one row per task); the window then runs over
    those small daily rows. ``trailing_share`` and ``rise`` are null until a field has
    ``min_history`` earlier days.
    """
    from pyspark.sql import Window

    dated = records.filter(F.col("snapshot_id").isNotNull()).withColumn("day", stamp_day(F.col("stamp")))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in RECORD_FIELDS:
        c = F.col(f)
        aggs.append(F.count_if(c.isNull() | c.isin(list(SENTINELS)) | _is_near(c)).alias(f"{f}__missing"))
    daily = dated.groupBy("source", "day").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}__missing").alias("n_missing")) for f in RECORD_FIELDS])
    shares = daily.select("source", "day", "n_rows", F.inline(rows)).withColumn(
        "missing_share", F.col("n_missing").cast("double") / F.col("n_rows")
    )
    w = Window.partitionBy("source", "field").orderBy("day").rowsBetween(-window_days, -1)
    trailing = F.when(F.count(F.lit(1)).over(w) >= min_history, F.avg("missing_share").over(w))
    return (
        shares.withColumn("trailing_share", trailing)
        .withColumn("rise", F.col("missing_share") - F.col("trailing_share"))
        .select("source", "day", "field", "n_rows", "n_missing", "missing_share", "trailing_share", "rise")
    )


def sentinel_variant_census(records: DataFrame) -> DataFrame:
    """Placeholder-like values the exact rule misses, per field, with their row counts."""
    melted = melt_fields(records, [])
    return (
        melted.filter(_is_near(F.col("value")))
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def frequent_raw_values(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Raw values (null included) that make up more than ``share`` of all records, per field.

    Counts are exact: a map-side partial aggregation per (field, value) bounds the shuffle by
    the number of distinct values per task, and hot values collapse before the shuffle. The
    row total is one scalar from the Parquet footers.
    """
    n_total = records.count()
    melted = melt_fields(records, [])
    counts = melted.groupBy("field", "value").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.filter(F.col("approx_count") > F.lit(share * n_total))


def duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of two or more rows of one snapshot equal in every column but ``file_path``.
    Rows are grouped by a digest, so that long notes are not shuffled. Few rows have copies, so they are dealt by it
    before they are counted."""
    cols = [c for c in records.columns if c not in ("file_path", "stamp")]
    digests = records.filter(F.col("snapshot_id").isNotNull()).select(
        "snapshot_id", "url", "name", "edited", row_digest(*cols).alias("_digest")
    )
    return (
        dealt(digests, "_digest")
        .groupBy("snapshot_id", "url", "name", "edited", "_digest")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
        .select("snapshot_id", "url", "name", "edited", "n_copies")
    )


def name_collisions(records: DataFrame) -> DataFrame:
    """Names (trimmed, lower-cased) that two or more distinct urls share within a source."""
    key = F.lower(trim_ws(F.col("name")))
    keyed = (
        records.filter(F.col("url").isNotNull() & F.col("name").isNotNull())
        .select("source", "url", "name", key.alias("name_key"))
        .filter(~F.col("name_key").isin("", "unknown", "n/a"))
    )
    return (
        keyed.groupBy("source", "name_key")
        .agg(
            F.count_distinct("url").cast("int").alias("n_urls"),
            F.count_distinct("name").cast("int").alias("n_spellings"),
        )
        .filter(F.col("n_urls") >= 2)
    )
