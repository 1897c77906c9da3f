"""Landing of extracted records as raw snapshots, published only once complete.

Records are written as JSON Lines into a staging folder inside the raw zone
(``raw/_temporary/<run>``), one sub-folder per snapshot, by a normal parallel Spark write (a
large snapshot becomes several part files written by several tasks). Each
complete snapshot folder is then renamed into place as ``raw/<source>/<entity>_<stamp>.jsonl``.
A rename is atomic on HDFS and local disks, so a reader sees either nothing or the whole
snapshot; a failed write leaves only staging leftovers, which every reader ignores.
"""

from __future__ import annotations

import os
import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapclean.sinks.folders import folder_of, mounted_path, write_folders
from snapclean.versions import unescaped


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _land_on_mounted_disk(lines: DataFrame, root: str, staging: str) -> list[str]:
    """``land_snapshots`` with Python's own file functions (see :mod:`snapclean.sinks.folders`)."""
    os.makedirs(staging)
    published = []
    for source, name in write_folders(lines.sortWithinPartitions("_source", "_name"), staging):
        staged = os.path.join(staging, folder_of("_source", source), folder_of("_name", name))
        target = os.path.join(root, "raw", source, f"{name}.jsonl")
        if os.path.exists(target):
            continue
        os.makedirs(os.path.dirname(target), exist_ok=True)
        open(os.path.join(staged, "_SUCCESS"), "w").close()
        os.rename(staged, target)
        published.append(f"{source}/{name}")
    shutil.rmtree(staging)
    return sorted(published)


def land_snapshots(spark: SparkSession, records: DataFrame, zone_root: str) -> list[str]:
    """Write ``(snapshot_id, record)`` rows as snapshots under ``zone_root/raw``.

    ``snapshot_id`` is ``<source>/<name>``; ``record`` is one JSON text per line. Returns the
    snapshot ids published. A snapshot that already exists is left untouched (a landed
    snapshot is immutable), which also makes a retried landing idempotent. If one cannot be
    published the landing fails and leaves what it staged in place.
    """
    root = zone_root.rstrip("/")
    staging = f"{root}/raw/_temporary/landing-{uuid.uuid4().hex}"
    parts = F.split(F.col("snapshot_id"), "/")
    lines = records.select(parts[0].alias("_source"), F.element_at(parts, -1).alias("_name"), "record").hint(
        "rebalance", "_source", "_name"
    )
    mounted = mounted_path(spark, root)
    if mounted is not None:
        return _land_on_mounted_disk(lines, mounted, os.path.join(mounted, staging[len(root) + 1:]))
    lines.write.partitionBy("_source", "_name").text(staging)
    fs, jvm = _fs(spark, staging)
    Path = jvm.org.apache.hadoop.fs.Path
    staged_root = Path(staging)
    moves = []
    if fs.exists(staged_root):
        for snap_dir in fs.globStatus(Path(f"{staging}/_source=*/_name=*")):
            if not snap_dir.isDirectory():
                continue
            source = unescaped(snap_dir.getPath().getParent().getName()[len("_source="):])
            name = unescaped(snap_dir.getPath().getName()[len("_name="):])
            moves.append((snap_dir.getPath(), source, name))

    def publish(move) -> str | None:
        src, source, name = move
        target = Path(f"{root}/raw/{source}/{name}.jsonl")
        if fs.exists(target):
            return None
        fs.mkdirs(target.getParent())
        if not fs.rename(src, target):
            raise RuntimeError(f"could not publish {source}/{name}; its records stay in {src}")
        fs.create(Path(target, "_SUCCESS")).close()
        return f"{source}/{name}"

    # Publishing is one metadata call sequence per snapshot; a few threads overlap their
    # round trips to the file system (no data passes through the driver).
    with ThreadPoolExecutor(max_workers=16) as pool:
        published = [p for p in pool.map(publish, moves) if p is not None]
    fs.delete(staged_root, True)
    return sorted(published)
