"""Row-level views of the raw records: placeholder nulling, null counts and rule filters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.functions.rules import row_null_count
from snapclean.operators.cleaning import (
    DEPLOYED,
    PROTOTYPE,
    RECORD_FIELDS,
    fence,
    filter_max,
    filter_null_count,
    parsed_mass,
    sentinel_to_null,
    with_rules,
)

LINEAGE = ("source", "file_path")


def null_sentinels(records: DataFrame) -> DataFrame:
    """Every record with exact placeholder cells of the eight fields set to null; idempotent."""
    return sentinel_to_null(records)


def row_null_counts(records: DataFrame) -> DataFrame:
    """Lineage, the eight nulled fields and ``null_count`` (0 to 8) per record."""
    nulled = sentinel_to_null(records.select(*LINEAGE, *RECORD_FIELDS))
    return nulled.withColumn("null_count", row_null_count(RECORD_FIELDS))


def mass_limit_filter(records: DataFrame, limit: float = 1000.0) -> DataFrame:
    """Records whose mass parses (32-bit, commas fail) to at most ``limit``; adds ``mass_kg``."""
    out = records.select(*LINEAGE, *RECORD_FIELDS).withColumn(
        "mass_kg", parsed_mass(F.col("mass"), DEPLOYED)
    )
    return filter_max(out, "mass_kg", limit)


def null_count_filter(records: DataFrame, reject_at: int = 3) -> DataFrame:
    """Records with fewer than ``reject_at`` nulls among the eight fields, nulled."""
    nulled = sentinel_to_null(records.select(*LINEAGE, *RECORD_FIELDS))
    return filter_null_count(nulled, RECORD_FIELDS, reject_at)


def min_non_null_filter(records: DataFrame, max_missing: int = 2) -> DataFrame:
    """Records with at most ``max_missing`` nulls among the eleven prototype output columns.

    No mass limit applies; ``mass`` is the parsed DOUBLE.
    """
    nulled = sentinel_to_null(records.select(*LINEAGE, *RECORD_FIELDS))
    derived = with_rules(nulled, replace(PROTOTYPE, max_missing=max_missing), "_p_")
    kept = fence(derived).filter(F.col("_p_nulls_ok"))
    return kept.select(
        *LINEAGE,
        *[F.col("_p_kg").alias("mass") if c == "mass" else F.col(c) for c in RECORD_FIELDS],
        F.col("_p_year").alias("normalized_birth_year"),
        F.col("_p_lb").alias("mass_lb"),
        F.col("_p_gid").alias("gender_id"),
    )
