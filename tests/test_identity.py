"""Persons unified over sources, against a plain merge of groups."""

from __future__ import annotations

import math
import re

import duckdb
import pytest

from snapclean.operators.identity import unify_persons
from snapclean.plans.history_queries import unify_persons as unify_stored_persons
from tests.conftest import data_dir

SCHEMA = "source string, url string, name string, birth_year string"


def mark(name, year):
    if name is None or year is None or name.strip().lower() in ("", "unknown", "n/a"):
        return None
    text = year.replace("BBY", "").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) or math.isinf(float(text)):
        return None
    return name.strip().lower(), float(text)


def merged(rows):
    """Each person's group, by joining the groups of all who share a mark."""
    group, holders = {}, {}
    for source, url, name, year in rows:
        if url is None:
            continue
        person = (source, url)
        group.setdefault(person, {person})
        key = mark(name, year)
        if key is not None:
            other = group[holders.setdefault(key, person)]
            if other is not group[person]:
                other |= group[person]
                for member in list(group[person]):
                    group[member] = other
    return {(*person, *min(g), len(g), len({source for source, _ in g})) for person, g in group.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_persons(spark, scale):
    base = data_dir(scale)
    rows = duckdb.sql(f"SELECT source, url, name, birth_year FROM '{base}/person_records.parquet'").fetchall()
    got = [tuple(r) for r in unify_stored_persons(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == merged(rows)


def test_chains_case_padding_and_numbers(spark):
    rows = [
        ("b", "1", " Éva ", "19BBY"), ("a", "9", "éVA", "19.0"), ("a", "9", "Eve", "0BBY"), ("c", "3", "eve", "-0"),
        ("a-b", "1", "Solo", "5"), ("a", "5", "solo", "5e0 BBY"), ("a", "6", "Solo", "6"),
        ("a", "7", "unknown", "1"), ("a", "8", "Unknown", "1"), ("a", "71", "Max", "1e99"), ("a", "72", "Max", "1e99"),
        ("a", "73", "", "1"), ("a", "74", " ", "1"), ("a", None, "Solo", "6"), ("a", "75", None, None),
    ]
    got = {tuple(r) for r in unify_persons(spark.createDataFrame(rows, SCHEMA)).collect()}
    alone = {("a", url, "a", url, 1, 1) for url in ("6", "7", "8", "71", "72", "73", "74", "75")}
    assert got == alone | {
        ("b", "1", "a", "9", 3, 3), ("a", "9", "a", "9", 3, 3), ("c", "3", "a", "9", 3, 3),
        ("a-b", "1", "a", "5", 2, 2), ("a", "5", "a", "5", 2, 2),
    }


def test_no_records(spark):
    assert unify_persons(spark.createDataFrame([], SCHEMA)).isEmpty()
