"""Approximate queries checked against exact values within their stated error."""

from __future__ import annotations

import pytest

from snapclean.plans import record_queries as rq
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_persons_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = dict(
        ((s, (u, n)) for s, u, n in duck(base).sql(
            "SELECT source, count(DISTINCT url), count(*) FROM person_records WHERE url IS NOT NULL GROUP BY source"
        ).fetchall())
    )
    got = {r.source: (r.approx_persons, r.n_rows) for r in rq.approx_distinct_persons(spark, base).collect()}
    assert set(got) == set(exact)
    for source, (urls, rows) in exact.items():
        approx, n = got[source]
        assert n == rows
        if urls <= 100:
            assert approx == urls
        else:
            assert abs(approx - urls) <= 0.05 * urls
