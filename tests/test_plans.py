"""Plan shape: scans read only the columns a query needs, and rules stay JVM-side."""

from __future__ import annotations

import re

import pytest

from snapclean.plans import record_queries
from tests.conftest import data_dir


def scanned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn,absent",
    [
        (record_queries.stage_counts, ["notes", "tags", "origin", "url", "edited"]),
        (record_queries.gender_rules, ["notes", "name", "mass", "file_path"]),
    ],
)
def test_scans_are_pruned(spark, fn, absent):
    plan = scanned(fn(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    assert schemas
    for col in absent:
        assert all(f"{col}:" not in s for s in schemas), (col, schemas)


def test_rule_counting_stays_in_the_jvm(spark):
    plan = scanned(record_queries.rule_drop_counts(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
