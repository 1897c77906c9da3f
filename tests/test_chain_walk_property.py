"""Chain walking on random page graphs (loops, dead links, failed and refetched pages) against
the plain-Python walk. Every page is made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from snapclean.operators.pages import extract_run_report, page_chain_order
from tests import brute_pages as bp

SCHEMA = (
    "fetch_id bigint, run_id string, start_url string, page_url string, http_status int, "
    "body string, fetched_at timestamp"
)


@st.composite
def fetch_logs(draw):
    rows = []
    fid = 0
    for run in range(draw(st.integers(1, 4))):
        n = draw(st.integers(1, 9))
        urls = [f"http://r{run}/p{i}" for i in range(n)]
        for i in range(n + draw(st.integers(0, 2))):
            url = urls[i % n]
            nxt = draw(st.sampled_from(["null", "empty", "absent", "dead", "link", "link", "link"]))
            doc = {"results": [{"url": f"{url}#{k}"} for k in range(draw(st.integers(0, 2)))]}
            if nxt == "null":
                doc["next"] = None
            elif nxt == "empty":
                doc["next"] = ""
            elif nxt == "dead":
                doc["next"] = f"http://r{run}/gone"
            elif nxt == "link":
                doc["next"] = urls[draw(st.integers(0, n - 1))]
            status = draw(st.sampled_from([200, 200, 200, 200, 500]))
            body = json.dumps(doc)
            if draw(st.integers(0, 9)) == 0:
                body = '{"results": ['
            rows.append((fid, f"run{run}", urls[0], url, status, body, dt.datetime(2026, 4, 1)))
            fid += 1
    return rows


@settings(max_examples=10, deadline=None)
@given(fetch_logs())
def test_walk_matches_python(spark, rows):
    pages = spark.createDataFrame(rows, SCHEMA)
    keys = ["fetch_id", "run_id", "start_url", "page_url", "http_status", "body", "fetched_at"]
    walked = bp.walk([dict(zip(keys, r)) for r in rows])
    assert Counter(tuple(r) for r in extract_run_report(spark, pages).collect()) == Counter(
        v["report"] for v in walked.values()
    )
    assert Counter(tuple(r) for r in page_chain_order(spark, pages).collect()) == Counter(
        row for v in walked.values() for row in v["chain"]
    )
