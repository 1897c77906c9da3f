"""Lineage checks between the processed table and the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.operators.cleaning import DEPLOYED, RECORD_FIELDS, clean

# Columns two cleaned rows are compared on; mass_lb is rounded to 6 decimals first.
COMPARED = (*RECORD_FIELDS, "normalized_birth_year", "gender_id", "mass_lb_6")


def processed_staleness(processed: DataFrame, records: DataFrame) -> DataFrame:
    """Per processed snapshot: stored rows, rows a fresh deployed cleaning keeps, their multiset
    intersection, whether raw rows exist, and whether the stored rows are stale.

    Stored and fresh rows are tagged and unioned, then counted per (snapshot, compared values)
    in one aggregation: a single shuffle, with nulls grouping as equal, instead of a join.
    Only snapshots present in the processed table are cleaned (a semi-join on their ids).
    """
    ids = processed.select("snapshot_id").distinct()
    raw = records.join(ids, "snapshot_id", "left_semi")
    present = raw.groupBy("snapshot_id").agg(F.lit(True).alias("raw_present"))
    fresh = clean(raw, DEPLOYED)

    def keyed(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            "snapshot_id",
            *RECORD_FIELDS,
            F.col("normalized_birth_year").cast("float").alias("normalized_birth_year"),
            "gender_id",
            F.round(F.col("mass_lb").cast("double"), 6).alias("mass_lb_6"),
            F.lit(side).alias("_side"),
        )

    both = keyed(processed, 0).unionByName(keyed(fresh, 1))
    per_value = both.groupBy("snapshot_id", *COMPARED).agg(
        F.count_if(F.col("_side") == 0).alias("_p"), F.count_if(F.col("_side") == 1).alias("_f")
    )
    per_snap = per_value.groupBy("snapshot_id").agg(
        F.sum("_p").cast("bigint").alias("n_processed"),
        F.sum("_f").cast("bigint").alias("n_fresh"),
        F.sum(F.least("_p", "_f")).cast("bigint").alias("n_matching"),
    ).filter(F.col("n_processed") > 0)
    out = per_snap.join(present, "snapshot_id", "left").select(
        "snapshot_id",
        "n_processed",
        "n_fresh",
        "n_matching",
        F.coalesce(F.col("raw_present"), F.lit(False)).alias("raw_present"),
        ((F.col("n_matching") < F.col("n_processed")) | (F.col("n_matching") < F.col("n_fresh"))).alias("stale"),
    )
    return out
