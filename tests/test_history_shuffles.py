"""How the queries about records and persons move them, and what they hold in memory before that."""

from __future__ import annotations

import pytest

from snapclean.operators import corrections, quality
from snapclean.operators.cleaning import RECORD_FIELDS

QUERIES = [ corrections.blanked_values]
DEALT_FIRST = [quality.duplicate_records, corrections.upstream_corrections]


def plan_of(spark, query) -> list[str]:
    columns = ["source", "url", "snapshot_id", "stamp", "edited", "file_path", *RECORD_FIELDS]
    record = ["s", "u", "s/people_20260101_020000", "20260101_020000", *["x"] * 10]
    records = spark.createDataFrame([record], ", ".join(f"{c} string" for c in columns))
    return query(records)._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_records_are_dealt_by_person_once(spark, query):
    keys = [line.split("hashpartitioning(")[1] for line in plan_of(spark, query) if "Exchange hashpartitioning(" in line]
    assert len([k for k in keys if "url#" in k]) == 1


@pytest.mark.parametrize("query", DEALT_FIRST, ids=lambda q: q.__name__)
def test_tasks_that_read_records_neither_sort_nor_group_them(spark, query):
    step, reading = [], []
    for line in plan_of(spark, query):
        step = [] if "Exchange" in line else [*step, line]
        if "Scan" in line:
            reading += step
            step = []
    assert reading and not [line for line in reading if "Sort" in line or ("Aggregate" in line and "url#" in line)]
