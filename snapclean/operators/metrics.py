"""Counts and summaries of cleaning: rows read and kept, drops per rule, per-source statistics.

All of them evaluate the rule expressions inside one aggregation, so a count never needs a
second scan, and partial (map-side) aggregation keeps every shuffle at one row per group and
task, however hot a snapshot or source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.functions.paths import stamp_day
from snapclean.operators.cleaning import (
    DEPLOYED,
    PROTOTYPE,
    RECORD_FIELDS,
    annotate,
    sentinel_to_null,
    with_rules,
)

# What reports break the cleaned roster down by.
BREAKDOWN_COLUMNS = ("source", "gender_id", "hair_color", "skin_color", "eye_color")


def _nulled(records: DataFrame, keep: list[str]) -> DataFrame:
    return sentinel_to_null(records.select(*keep, *RECORD_FIELDS))


def with_both_profiles(df: DataFrame) -> DataFrame:
    """Placeholder-nulled rows with both profiles' rule columns (prefixes ``_d_`` and ``_p_``)."""
    return with_rules(with_rules(df, DEPLOYED, "_d_"), PROTOTYPE, "_p_")


def stage_counts(records: DataFrame) -> DataFrame:
    """Per snapshot: rows read and rows each profile keeps."""
    rows = with_both_profiles(_nulled(records.filter(F.col("snapshot_id").isNotNull()), ["snapshot_id"]))
    return rows.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.col("_d_mass_ok") & F.col("_d_nulls_ok")).alias("n_kept_deployed"),
        F.count_if(F.col("_p_mass_ok") & F.col("_p_nulls_ok")).alias("n_kept_prototype"),
    )


def rule_drop_counts(records: DataFrame) -> DataFrame:
    """Per snapshot and profile: rows in, dropped by the mass rule, then by the null rule, out.

    A row failing both rules is charged to the mass rule, which runs first.
    """
    aggs = [F.count(F.lit(1)).alias("n_in")]
    for name, pre in (("deployed", "_d_"), ("prototype", "_p_")):
        ok_mass, ok_nulls = F.col(f"{pre}mass_ok"), F.col(f"{pre}nulls_ok")
        aggs += [
            F.count_if(~ok_mass).alias(f"{name}__mass"),
            F.count_if(ok_mass & ~ok_nulls).alias(f"{name}__nulls"),
        ]
    rows = with_both_profiles(_nulled(records.filter(F.col("snapshot_id").isNotNull()), ["snapshot_id"]))
    per_snap = rows.groupBy("snapshot_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("profile"),
                F.col(f"{name}__mass").alias("dropped_mass"),
                F.col(f"{name}__nulls").alias("dropped_nulls"),
            )
            for name in ("deployed", "prototype")
        ]
    )
    return per_snap.select("snapshot_id", "n_in", F.inline(rows)).select(
        "snapshot_id",
        "profile",
        "n_in",
        "dropped_mass",
        "dropped_nulls",
        (F.col("n_in") - F.col("dropped_mass") - F.col("dropped_nulls")).alias("n_out"),
    )


def kept_deployed(records: DataFrame, keep: list[str]) -> DataFrame:
    """Rows the deployed rules keep, with ``keep`` lineage columns and the derived values."""
    ann = annotate(records.select(*keep, *RECORD_FIELDS), DEPLOYED)
    return ann.filter(F.col("_mass_ok") & F.col("_nulls_ok"))


def gender_mix_per_snapshot(records: DataFrame) -> DataFrame:
    kept = kept_deployed(records.filter(F.col("snapshot_id").isNotNull()), ["snapshot_id"])
    return kept.groupBy("snapshot_id", "gender_id").agg(F.count(F.lit(1)).alias("n_rows"))


def mass_stats_per_source(records: DataFrame) -> DataFrame:
    kept = kept_deployed(records, ["source"])
    return kept.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.min("_mass_kg").alias("min_kg"),
        F.max("_mass_kg").alias("max_kg"),
        F.avg(F.col("_mass_kg").cast("double")).alias("avg_kg"),
        F.avg("mass_lb").alias("avg_lb"),
    )


def kept_trend_daily(records: DataFrame) -> DataFrame:
    """Per source and snapshot day: rows read, rows kept by the deployed rules, and the ratio."""
    dated = records.filter(F.col("snapshot_id").isNotNull()).withColumn(
        "day", stamp_day(F.col("stamp"))
    )
    rows = with_rules(_nulled(dated, ["source", "day"]), DEPLOYED, "_d_")
    out = rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.col("_d_mass_ok") & F.col("_d_nulls_ok")).alias("n_kept"),
    )
    return out.withColumn("keep_ratio", F.col("n_kept").cast("double") / F.col("n_read"))


def approx_distinct_persons(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per source: estimated distinct urls (HyperLogLog sketch) and how many rows have a url.

    Sketches merge map-side, so a source holding a third of all rows still ships one small
    sketch per task. ``lg_config_k=14`` gives a relative standard error under 1%, and small
    cardinalities are counted exactly by the sketch's list mode.
    """
    return records.filter(F.col("url").isNotNull()).groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_config_k)).alias("approx_persons"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_mass_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source: kept rows and approximate p50, p90, p99 of deployed-parsed mass.

    ``percentile_approx`` returns values present in the data with rank error at most
    ``n / accuracy``; its summaries merge map-side like any partial aggregate.
    """
    kept = kept_deployed(records, ["source"])
    q = F.percentile_approx("_mass_kg", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_kept"), q.alias("_q"))
        .select(
            "source",
            "n_kept",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def keep_ratio_drops(
    records: DataFrame, window_days: int = 7, min_history: int = 3, threshold: float = 0.15
) -> DataFrame:
    """Source days whose keep ratio falls more than ``threshold`` below the mean ratio of the
    source's previous ``window_days`` snapshot days (at least ``min_history`` of them).

    Built on :func:`kept_trend_daily`: one row per source and day, so the window per source
    runs over days, not records.
    """
    from pyspark.sql import Window

    daily = kept_trend_daily(records)
    w = Window.partitionBy("source").orderBy("day").rowsBetween(-window_days, -1)
    scored = daily.withColumns(
        {
            "trailing_ratio": F.avg("keep_ratio").over(w),
            "_history": F.count(F.lit(1)).over(w),
        }
    )
    return scored.filter(
        (F.col("_history") >= min_history)
        & (F.col("keep_ratio") < F.col("trailing_ratio") - F.lit(threshold))
    ).select(
        "source",
        "day",
        "n_read",
        "n_kept",
        "keep_ratio",
        "trailing_ratio",
        (F.col("trailing_ratio") - F.col("keep_ratio")).alias("drop"),
    )


def roster_breakdown(cleaned: DataFrame, by: Sequence[str] = BREAKDOWN_COLUMNS) -> DataFrame:
    """Cleaned rows by every subset of the columns ``by``, named in ``grouped_by``, down to the grand total:
    rows, mean mass and mean birth year. A null value is a group of its own.

    Rows are added up by all columns first, so only groups are repeated for the subsets, not rows."""
    means = {"avg_mass_lb": "mass_lb", "avg_birth_year": "normalized_birth_year"}
    finest = cleaned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c).cast("double")).alias(f"{c}_sum") for c in means.values()],
        *[F.count(c).alias(f"{c}_n") for c in means.values()],
    )
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    return finest.cube(*by).agg(
        named.alias("grouped_by"),
        F.sum("n").alias("n_rows"),
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(mean) for mean, c in means.items()],
    ).select("grouped_by", *by, "n_rows", *means)
