"""Text files in a folder for each snapshot, written by the tasks themselves where disks are mounted.

On a mounted disk Hadoop starts a process for the permissions of every file and folder it makes, unless its native
library is there. With a file for each snapshot that takes many times as long as the writing.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Executors may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What Spark calls the partition of nulls and empty texts, and the characters it escapes.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SPECIAL = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` for Python's own file functions, or None if it is not on a mounted disk."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return full.getPath() if full.getScheme() == "file" else None


def folder_of(column: str, value: str) -> str:
    """The folder name that Spark gives a partition."""
    return f"{column}={_SPECIAL.sub(lambda m: f'%{ord(m[0]):02X}', value)}"


def write_folders(rows: DataFrame, root: str) -> list[tuple[str, ...]]:
    """Write ``rows`` to the new folder ``root`` on a mounted disk as ``partitionBy(...).text(root)`` would, and return
    the values of each folder written.

    The last column is the line, those before it name the folder. Rows of one folder must follow each other in their
    partition. A file gets its name once it is whole, so a task that runs again replaces its own files."""
    *keys, _ = rows.columns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for n, (values, group) in enumerate(groupby(lines, key=lambda row: row[:-1])):
            values = [v or _NO_VALUE for v in values]
            name = f"part-{task.partitionId():05d}-{n}.txt"
            folder = os.path.join(root, *map(folder_of, keys, values))
            os.makedirs(folder, exist_ok=True)
            unfinished = os.path.join(folder, f"_{task.taskAttemptId()}-{name}")
            with open(unfinished, "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{row[-1] or ''}\n" for row in group)
            os.replace(unfinished, os.path.join(folder, name))
            yield pa.RecordBatch.from_pylist([dict(zip(keys, values))], schema=written)

    written = pa.schema([(k, pa.string()) for k in keys])
    found = rows.mapInArrow(write, ", ".join(f"`{k}` string" for k in keys)).toArrow()
    return sorted(set(zip(*(c.to_pylist() for c in found.columns))), key=str)
