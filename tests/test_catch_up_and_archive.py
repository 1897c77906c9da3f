"""Catching up on unprocessed snapshots, archiving, page checks and weekly retention on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from snapclean.operators import pages

PERSON = dict(name="Ann", height="170", mass="60", hair_color="brown", skin_color="fair", eye_color="blue", birth_year="19BBY", gender="female")


def test_a_repeated_key_does_not_spoil_a_page(spark):
    body = '{"count": 3, "results": [{"name": "A", "name": "B"}, {"name": "B"}], "next": null}'
    log = spark.createDataFrame(
        [(1, "r", "p", "p", 200, body), (2, "q", "p", "p", 200, '{"results": []} oops')],
        "fetch_id bigint, run_id string, start_url string, page_url string, http_status int, body string",
    )
    flat = [(r.fetch_id, r.run_id, r.pos, json.loads(r.record)) for r in pages.page_records_flatten(log).collect()]
    assert flat == [(1, "r", 0, {"name": "B"}), (1, "r", 1, {"name": "B"})]
    assert [tuple(r) for r in pages.extract_completeness(spark, log).collect()] == [("r", 3, 2, 1, "short")]
