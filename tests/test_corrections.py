"""Blanked values, persons that the rules drop, and the breakdown of the roster, on rows made up for the tests."""

from __future__ import annotations

from snapclean.operators.cleaning import RECORD_FIELDS
from snapclean.operators.corrections import upstream_corrections
from snapclean.operators.metrics import roster_breakdown

GOOD = dict(zip(RECORD_FIELDS, ("Ana", "170", "60", "brown", "fair", "blue", "19BBY", "female")))
COLUMNS = ("source", "url", "snapshot_id", *RECORD_FIELDS)
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def rows(spark, *seen):
    """Records of (url, day, changed fields) of the source ``s``."""
    made = [{"source": "s", "url": url, "snapshot_id": day and f"s/people_2026010{day}_000000", **GOOD, **changed} for url, day, changed in seen]
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in made], SCHEMA)


def test_dropped_persons_with_their_faults(spark):
    blank = {"name": None, "height": "n/a", "gender": "unknown"}
    records = rows(
        spark,
        ("heavy", 1, {}), ("heavy", 2, {"mass": "1,358"}), ("heavy", 4, {"mass": "2000"}),
        ("blank", 3, blank), ("blank", 4, blank), ("blank", 4, {"mass": None}),
        ("one good record", 4, {"mass": None}), ("one good record", 4, {}),
        ("gone", 3, {"mass": None}), (None, 4, {"mass": None}),
    )
    got = {r.url: (r.fields, r.last_kept, r.dropped_since) for r in upstream_corrections(records).collect()}
    assert got == {
        "heavy": (["mass"], "s/people_20260101_000000", "s/people_20260102_000000"),
        "blank": (["gender", "height", "mass", "name"], None, "s/people_20260103_000000"),
    }


def test_a_null_colour_is_not_a_subtotal(spark):
    schema = "source string, hair_color string, mass_lb double, normalized_birth_year float"
    cleaned = spark.createDataFrame([("s", None, 1.0, None), ("s", "red", 3.0, 5.0)], schema)
    got = {tuple(r) for r in roster_breakdown(cleaned, ("source", "hair_color")).collect()}
    assert got == {
        ("source,hair_color", "s", None, 1, 1.0, None), ("source,hair_color", "s", "red", 1, 3.0, 5.0),
        ("source", "s", None, 2, 2.0, 5.0), ("", None, None, 2, 2.0, 5.0),
        ("hair_color", None, None, 1, 1.0, None), ("hair_color", None, "red", 1, 3.0, 5.0),
    }
    assert roster_breakdown(cleaned.limit(0), ("source", "hair_color")).isEmpty()
