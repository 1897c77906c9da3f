"""Command line: run a job over live folders.

    python -m snapclean clean-latest --zone ZONE --out OUT [--profile deployed|prototype] [--num-files N] [--report DIR]
    python -m snapclean backfill     --zone ZONE --out TABLE
    python -m snapclean ingest       --pages FETCH_LOG_PARQUET --zone ZONE
    python -m snapclean reprocess    --zone ZONE --requests REQUESTS_PARQUET --table TABLE
    python -m snapclean stream-clean --zone ZONE --out OUT --checkpoint CP [--profile ...] [--continuous]

``ZONE`` holds ``raw/<source>/<entity>_<stamp>.json`` or ``.jsonl/`` snapshots. The Spark
session comes from the environment (``spark-submit``); set ``spark.checkpoint.dir`` to a
folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapclean.operators.rawzone import latest_snapshot
from snapclean.plans import jobs
from snapclean.session import cut_lineage
from snapclean.sources.rawzone import list_raw_zone, read_snapshot_files
from snapclean.sources.tables import data_files
from snapclean.streaming import jobs as streaming
from snapclean.streaming.sources import arriving_records


def newest_records(spark: SparkSession, zone: str) -> tuple[DataFrame, DataFrame]:
    """The zone's listing, and the records of each source's newest snapshot."""
    listing = cut_lineage(list_raw_zone(spark, zone))
    newest = latest_snapshot(listing).select("snapshot_id")
    files = data_files(listing).filter("size_bytes > 0").join(newest, "snapshot_id", "left_semi")
    return listing, read_snapshot_files(spark, zone, [r.path for r in files.select("path").collect()], strict=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapclean")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("clean-latest")
    p.add_argument("--zone", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--profile", default="deployed")
    p.add_argument("--num-files", type=int)
    p.add_argument("--report", help="folder for the outcome of each source's newest snapshot")
    p = sub.add_parser("backfill")
    p.add_argument("--zone", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--report", help="folder of the rows read and kept per snapshot; <out>_report if not given")
    p = sub.add_parser("ingest")
    p.add_argument("--pages", required=True)
    p.add_argument("--zone", required=True)
    p = sub.add_parser("reprocess")
    p.add_argument("--zone", required=True)
    p.add_argument("--requests", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--report", help="folder of the rejected requests; <table>_rejected if not given")
    p = sub.add_parser("stream-clean")
    p.add_argument("--zone", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--profile", default="deployed")
    p.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"snapclean-{args.job}").getOrCreate()
    if args.job == "clean-latest":
        listing, recs = newest_records(spark, args.zone)
        jobs.clean_latest(spark, listing, recs, args.out, args.profile, args.num_files, args.report)
    elif args.job == "backfill":
        recs = read_snapshot_files(spark, args.zone)
        _, counts = jobs.backfill(spark, recs, args.out, args.report or f"{args.out.rstrip('/')}_report")
        totals = counts.agg(F.sum("n_read").alias("read"), F.sum("n_kept").alias("kept")).first()
        print(f"[backfill] rows read {totals.read}, kept {totals.kept}")
    elif args.job == "ingest":
        _, report = jobs.ingest(spark, spark.read.parquet(args.pages), args.zone)
        for r in report.orderBy("run_id").toLocalIterator():
            print(f"[ingest] {r.run_id}: {r.status} {r.reason or ''} pages={r.n_pages} records={r.n_records}")
    elif args.job == "reprocess":
        recs = read_snapshot_files(spark, args.zone)
        jobs.run_reprocess(spark, spark.read.parquet(args.requests), recs, args.table, args.report or f"{args.table.rstrip('/')}_rejected")
    elif args.job == "stream-clean":
        stream = arriving_records(spark, args.zone)
        query = streaming.clean_on_arrival(
            stream, args.out, args.checkpoint, args.profile, available_now=not args.continuous
        )
        if args.continuous:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
