"""Live extraction: call the paginated API from the executors and land a raw snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapclean.functions.paths import ENTITY
from snapclean.session import cut_lineage
from snapclean.sinks.snapshots import land_snapshots
from snapclean.sources.paged import page_records, read_pages


def snapshot_name(run_ts: str, entity: str = ENTITY) -> str:
    """``<entity>_<yyyyMMdd_HHmmss>`` from a UTC run time ``yyyy-MM-dd HH:mm:ss``."""
    digits = run_ts.replace("-", "").replace(":", "").replace(" ", "_").replace("T", "_")
    return f"{entity}_{digits[:15]}"


def live_extract(
    spark: SparkSession,
    starts: dict[str, str],
    zone_root: str,
    run_ts: str,
    **transport: str,
) -> tuple[DataFrame, list[str]]:
    """Extract every source's chain (``starts`` maps source to start link) and land each as
    ``raw/<source>/<entity>_<stamp>.jsonl``. All-or-nothing per call: any failed chain fails the
    read before anything is published; a source whose chain has no records lands nothing.

    Returns the landed records ``(snapshot_id, seq, record)`` and the published snapshot ids.
    """
    by_start = spark.createDataFrame(list(starts.items()), "source string, start string")
    pages = read_pages(spark, list(starts.values()), **transport)
    name = snapshot_name(run_ts)
    recs = page_records(pages).join(by_start, "start").select(
        F.concat(F.col("source"), F.lit("/" + name)).alias("snapshot_id"),
        "seq",
        "record",
    )
    recs = cut_lineage(recs)
    published = land_snapshots(spark, recs.select("snapshot_id", "record"), zone_root)
    return recs, published
