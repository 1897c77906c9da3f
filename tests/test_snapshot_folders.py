"""Text files in a folder for each snapshot. All rows are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from snapclean.sinks.folders import write_folders
from snapclean.sinks.snapshots import land_snapshots


def files(root) -> dict[str, str]:
    found = {}
    for folder, _, names in os.walk(root):
        for name in (n for n in names if n.startswith("part-")):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as fh:
                found.setdefault(os.path.relpath(folder, root), []).append(fh.read())
    return {folder: "".join(sorted(texts)) for folder, texts in found.items()}


def test_folders_are_those_that_spark_writes(spark, tmp_path):
    names = ["plain", "a b", "50%", "x=y:z", "[q]{r}^", "é ü", "", None, "tab\there", "it's#1?*\\", '"']
    rows = spark.createDataFrame([(n, "s", line) for n in names for line in ("1\r", None, "ö")], "a string, b string, line string")
    rows = rows.repartition(3, "a").sortWithinPartitions("a", "b", F.col("line").desc())
    os.mkdir(tmp_path / "own")
    write_folders(rows, str(tmp_path / "own"))
    rows.write.partitionBy("a", "b").text(str(tmp_path / "spark"))
    assert files(tmp_path / "own") == files(tmp_path / "spark")


def test_a_landed_snapshot_stays_as_it_is(spark, tmp_path):
    land = lambda *rows: land_snapshots(spark, spark.createDataFrame(rows, "snapshot_id string, record string"), str(tmp_path))
    assert land(("s=1/people_1", "{}"), ("s=1/people_1", "{}")) == ["s=1/people_1"]
    assert land(("s=1/people_1", "[]"), ("t/people_2", "[]")) == ["t/people_2"]
    assert files(tmp_path / "raw") == {"s=1/people_1.jsonl": "{}\n{}\n", "t/people_2.jsonl": "[]\n"}
    assert sorted(os.listdir(tmp_path / "raw" / "s=1" / "people_1.jsonl"))[0] == "_SUCCESS"
