"""Person history queries against their SQL statements, and the current-state upsert."""

from __future__ import annotations

import pytest
from snapclean.plans import history_queries as q
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("snapshot_diff", q.SNAPSHOT_DIFF_SQL),
    ("person_churn_daily", q.PERSON_CHURN_DAILY_SQL),
    ("person_history", q.PERSON_HISTORY_SQL),
    ("person_current_state", q.PERSON_CURRENT_STATE_SQL),
    ("person_retention_weekly", q.PERSON_RETENTION_WEEKLY_SQL),
    ("known_values_roster", q.KNOWN_VALUES_ROSTER_SQL),
    ("upstream_corrections", q.UPSTREAM_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    base = data_dir(scale)
    assert_same_rows(getattr(q, name)(spark, base), duck(base), sql)
