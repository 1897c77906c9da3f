"""What is wrong with the records that sources send: values blanked for a while, and persons whose records
the cleaning rules drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapclean.operators.cleaning import DEPLOYED, RECORD_FIELDS, annotate, sentinel_to_null
from snapclean.session import dealt

PERSON = ("source", "url")
PERSON_IN_SNAPSHOT = (*PERSON, "snapshot_id")


def blanked_values(records: DataFrame) -> DataFrame:
    """Per person and snapshot the values that a source blanked for a while, in the columns of the fields; a
    field that needs no repair is null.

    A field is blank when all records of the person in the snapshot lack it. It gets its value back when the
    nearest snapshots before and after that have one agree on it and hold no second value. The windows run over one
    person's snapshots, not over records, and on the partitioning by person that records are dealt by."""
    keyed = sentinel_to_null(records.filter(F.col("snapshot_id").isNotNull() & F.col("url").isNotNull()))
    held = dealt(keyed.select(*PERSON_IN_SNAPSHOT, *RECORD_FIELDS), *PERSON).groupBy(*PERSON_IN_SNAPSHOT).agg(
        *[F.when(F.count(c) > 0, F.struct(F.min(c).alias("least"), F.max(c).alias("greatest"))).alias(c) for c in RECORD_FIELDS]
    )
    snapshots = Window.partitionBy(*PERSON)
    # Both frames grow row by row; one that looks ahead would be computed anew for every row.
    before = snapshots.orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, -1)
    after = snapshots.orderBy(F.desc("snapshot_id")).rowsBetween(Window.unboundedPreceding, -1)
    near = held.select(
        "*",
        *[F.last(c, ignorenulls=True).over(before).alias(f"{c}_before") for c in RECORD_FIELDS],
        *[F.last(c, ignorenulls=True).over(after).alias(f"{c}_after") for c in RECORD_FIELDS],
    )

    def restored(c: str):
        earlier, later = F.col(f"{c}_before"), F.col(f"{c}_after")
        agreed = (earlier == later) & (earlier["least"] == earlier["greatest"])
        return F.when(F.col(c).isNull() & agreed, earlier["least"]).alias(c)

    return near.select(*PERSON_IN_SNAPSHOT, *[restored(c) for c in RECORD_FIELDS]).filter(F.coalesce(*RECORD_FIELDS).isNotNull())


def with_values_restored(records: DataFrame, blanked: DataFrame) -> DataFrame:
    """All ``records``, unchanged but for the cells that ``blanked_values`` restores."""
    found = blanked.withColumnsRenamed({c: f"_restored_{c}" for c in RECORD_FIELDS})
    joined = records.join(found, list(PERSON_IN_SNAPSHOT), "left")
    return joined.select(*[F.coalesce(f"_restored_{c}", c).alias(c) if c in RECORD_FIELDS else F.col(c) for c in records.columns])


def upstream_corrections(records: DataFrame) -> DataFrame:
    """Persons in their source's latest snapshot of whom the deployed rules keep no record there: the ``fields`` at
    fault, the last snapshot that kept them (``last_kept``) and the first one after it that did not
    (``dropped_since``).

    The mass is at fault if it is missing, unreadable or too great; missing fields are if a record lacks too many.
    Records are dealt by person once, and every later step but the last join works on that partitioning."""
    found = annotate(records.filter(F.col("snapshot_id").isNotNull()).select(*PERSON_IN_SNAPSHOT, *RECORD_FIELDS), DEPLOYED)
    faults = [
        F.when((~F.col("_nulls_ok") & F.col(c).isNull()) | (~F.col("_mass_ok") if c == "mass" else F.lit(False)), c)
        for c in RECORD_FIELDS
    ]
    judged = found.filter(F.col("url").isNotNull()).select(
        *PERSON_IN_SNAPSHOT, (F.col("_mass_ok") & F.col("_nulls_ok")).alias("kept"), F.array_compact(F.array(*faults)).alias("faults")
    )
    in_snapshot = dealt(judged, *PERSON).groupBy(*PERSON_IN_SNAPSHOT).agg(
        F.max("kept").alias("kept"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("faults")))).alias("fields")
    )
    last_kept = F.max(F.when(F.col("kept"), F.col("snapshot_id"))).over(Window.partitionBy(*PERSON))
    dropped = in_snapshot.select("*", last_kept.alias("last_kept")).filter("last_kept IS NULL OR snapshot_id > last_kept")
    current = dropped.groupBy(*PERSON).agg(
        F.max_by("fields", "snapshot_id").alias("fields"),
        F.max("last_kept").alias("last_kept"),
        F.min("snapshot_id").alias("dropped_since"),
        F.max("snapshot_id").alias("snapshot_id"),
    )
    # The greatest text of a group is found by sorting, so records are reduced to snapshots before that.
    snapshots = records.filter(F.col("snapshot_id").isNotNull()).select("source", "snapshot_id").distinct()
    newest_first = Window.partitionBy("source").orderBy(F.desc("snapshot_id"))
    latest = snapshots.withColumn("_rn", F.row_number().over(newest_first)).filter("_rn = 1").drop("_rn")
    return current.join(latest, ["source", "snapshot_id"], "left_semi").select(*PERSON, "fields", "last_kept", "dropped_since")
