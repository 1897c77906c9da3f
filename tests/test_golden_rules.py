"""The cleaning rules on hand-made records: one record per edge case, under both profiles.

Every record below is made up for the test: a base record with one or more fields overridden.
Expected values are ``(normalized_birth_year, mass_lb, gender_id)`` or the rule that drops it.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapclean.operators.cleaning import annotate, clean
from snapclean.operators.filters import null_sentinels

BASE = {
    "height": "170", "mass": "70", "hair_color": "brown", "skin_color": "fair",
    "eye_color": "blue", "birth_year": "20BBY", "gender": "male",
}
L = 154.3234
CASES = [
    ("base", {}, (1980, L, "M"), (1980, L, "M")),
    ("female", {"gender": "female", "mass": "49"}, (1980, 108.02638, "F"), (1980, 108.02638, "F")),
    ("fractional", {"mass": "78.2", "birth_year": "41.9BBY"}, (1958.099976, 172.401277, "M"), (1958.1, 172.401284, "M")),
    ("at_limit", {"mass": "1000"}, (1980, 2204.62, "M"), (1980, 2204.62, "M")),
    ("over_limit", {"mass": "1000.5"}, "mass", "mass"),
    ("comma_over", {"mass": "1,358"}, "mass", "mass"),
    ("comma_at_limit", {"mass": "1,000"}, "mass", (1980, 2204.62, "M")),
    ("decimal_comma", {"mass": "7,5"}, "mass", (1980, 165.3465, "M")),
    ("float_edge", {"mass": "1000.00001"}, (1980, 2204.62, "M"), "mass"),
    ("mass_unknown", {"mass": "unknown"}, "mass", "mass"),
    ("mass_junk", {"mass": "heavy"}, "mass", "mass"),
    ("mass_negative", {"mass": "-5"}, (1980, -11.0231, "M"), (1980, -11.0231, "M")),
    ("birth_unknown", {"birth_year": "unknown"}, (None, L, "M"), (None, L, "M")),
    ("birth_plus_one", {"birth_year": "unknown", "hair_color": "n/a"}, (None, L, "M"), "nulls"),
    ("two_missing", {"hair_color": "n/a", "gender": "n/a"}, (1980, L, "N"), (1980, L, "N")),
    ("three_missing", {"hair_color": "n/a", "gender": "n/a", "height": "unknown"}, "nulls", "nulls"),
    ("bare_year", {"birth_year": "19"}, (1981, L, "M"), (None, L, "M")),
    ("other_era", {"birth_year": "4ABY"}, (None, L, "M"), (None, L, "M")),
    ("other_era_plus_two", {"birth_year": "4ABY", "hair_color": "n/a", "eye_color": None}, (None, L, "M"), "nulls"),
    ("double_suffix", {"birth_year": "BBY8BBY"}, (1992, L, "M"), (1992, L, "M")),
    ("upper_gender", {"gender": "Female"}, (1980, L, "N"), (1980, L, "F")),
    ("other_gender", {"gender": "none"}, (1980, L, "N"), (1980, L, "N")),
    ("near_sentinels", {"hair_color": "none", "skin_color": "grey, unknown", "eye_color": "Unknown", "height": "n/a", "gender": "n/a"}, (1980, L, "N"), (1980, L, "N")),
    ("empty_string", {"height": "", "hair_color": "n/a", "gender": "n/a"}, (1980, L, "N"), (1980, L, "N")),
    ("both_rules", {"mass": "unknown", "height": "unknown", "eye_color": "unknown"}, "mass", "mass"),
]
FIELDS = ("name", "height", "mass", "hair_color", "skin_color", "eye_color", "birth_year", "gender")


@pytest.fixture(scope="module")
def golden(spark):
    rows = [tuple(({"name": name} | BASE | over).get(f) for f in FIELDS) for name, over, _, _ in CASES]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


def outcome(row):
    if not row._mass_ok:
        return "mass"
    if not row._nulls_ok:
        return "nulls"
    return (row.normalized_birth_year, row.mass_lb, row.gender_id)


def close(a, b):
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return all(
        (x is None and y is None) or (x == y if isinstance(x, str) else x is not None and y is not None and abs(x - y) <= 1e-6 * max(1, abs(y)))
        for x, y in zip(a, b)
    )


@pytest.mark.parametrize("profile,pick", [("deployed", 2), ("prototype", 3)])
def test_edge_cases(golden, profile, pick):
    got = {r.name: outcome(r) for r in annotate(golden, profile).collect()}
    for case in CASES:
        assert close(got[case[0]], case[pick]), (case[0], got[case[0]], case[pick])


@pytest.mark.parametrize("profile,kept", [("deployed", 17), ("prototype", 16)])
def test_totals(golden, profile, kept):
    assert clean(golden, profile).count() == kept


def test_float_widening_is_kept(golden):
    """78.2 kg is 172.401277 lb through FLOAT and 172.401284 through DOUBLE."""
    d = annotate(golden.filter(F.col("name") == "fractional"), "deployed").first().mass_lb
    p = annotate(golden.filter(F.col("name") == "fractional"), "prototype").first().mass_lb
    assert round(d, 6) == 172.401277 and round(p, 6) == 172.401284


def test_sentinel_nulling_is_idempotent(golden):
    once = null_sentinels(golden)
    assert sorted(map(tuple, null_sentinels(once).collect())) == sorted(map(tuple, once.collect()))


def test_no_python_udf_and_no_exchange_in_cleaning(golden):
    plan = clean(golden, "prototype")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
