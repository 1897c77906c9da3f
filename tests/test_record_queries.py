"""Record-level queries against their SQL statements, on two scales and the odd tables."""

from __future__ import annotations

import pytest

from snapclean.plans import record_queries as rq
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("null_sentinels", rq.NULL_SENTINELS_SQL),
    ("row_null_counts", rq.ROW_NULL_COUNTS_SQL),
    ("mass_limit_filter", rq.MASS_LIMIT_FILTER_SQL),
    ("null_count_filter", rq.NULL_COUNT_FILTER_SQL),
    ("min_non_null_filter", rq.MIN_NON_NULL_FILTER_SQL),
    ("birth_year_rules", rq.BIRTH_YEAR_RULES_SQL),
    ("mass_rules", rq.MASS_RULES_SQL),
    ("gender_rules", rq.GENDER_RULES_SQL),
    ("stage_counts", rq.STAGE_COUNTS_SQL),
    ("rule_drop_counts", rq.RULE_DROP_COUNTS_SQL),
    ("field_quality", rq.FIELD_QUALITY_SQL),
    ("sentinel_variant_census", rq.SENTINEL_VARIANT_CENSUS_SQL),
    ("frequent_raw_values", rq.FREQUENT_RAW_VALUES_SQL),
    ("duplicate_records", rq.DUPLICATE_RECORDS_SQL),
    ("name_collisions", rq.NAME_COLLISIONS_SQL),
    ("gender_mix_per_snapshot", rq.GENDER_MIX_PER_SNAPSHOT_SQL),
    ("mass_stats_per_source", rq.MASS_STATS_PER_SOURCE_SQL),
    ("kept_trend_daily", rq.KEPT_TREND_DAILY_SQL),
    ("profile_disagreements", rq.PROFILE_DISAGREEMENTS_SQL),
    ("keep_ratio_drops", rq.KEEP_RATIO_DROPS_SQL),
    ("field_drift", rq.FIELD_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    base = data_dir(scale)
    df = getattr(rq, name)(spark, base)
    assert_same_rows(df, duck(base), sql, digits=7)


def test_field_drift_flags_a_field_that_goes_blank(spark):
    """Hand-built rows: 'mass' is filled for four days, then blank, placeholder or
    near-placeholder on the fifth; a row outside any snapshot is ignored."""
    from pyspark.sql import functions as F

    from snapclean.operators import quality
    from snapclean.operators.cleaning import RECORD_FIELDS

    rows = []
    for day in range(1, 6):
        for i, mass in enumerate(["70", "80", "90", "65"] if day < 5 else [None, "unknown", " N/A ", "75"]):
            rows.append(("a", f"a/2026010{day}T000000Z", f"2026010{day}T000000Z", f"Person {i}", mass))
    rows.append(("a", None, None, "orphan", None))
    df = spark.createDataFrame(rows, "source string, snapshot_id string, stamp string, name string, mass string")
    for f in RECORD_FIELDS:
        if f not in ("name", "mass"):
            df = df.withColumn(f, F.lit("x"))
    got = {
        (r["day"].day, r["field"]): r
        for r in quality.field_drift(df).filter(F.col("field").isin("mass", "name")).collect()
    }
    assert len(got) == 10
    assert got[(5, "mass")]["n_rows"] == 4 and got[(5, "mass")]["n_missing"] == 3
    assert got[(5, "mass")]["missing_share"] == 0.75
    assert got[(5, "mass")]["trailing_share"] == 0.0 and got[(5, "mass")]["rise"] == 0.75
    assert got[(3, "mass")]["trailing_share"] is None and got[(4, "mass")]["trailing_share"] == 0.0
    assert got[(5, "name")]["rise"] == 0.0
