"""The paginated source, snapshot landing and raw-zone reading on hand-made files.

Every page, record and file below is made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from snapclean.plans.extract import live_extract
from snapclean.sources.paged import link_file, page_ranges, page_records, read_pages


def site(tmp_path, pages: dict[str, object]) -> str:
    base = str(tmp_path / "site")
    os.makedirs(base, exist_ok=True)
    for url, body in pages.items():
        with open(link_file(base, url), "w", encoding="utf-8") as fh:
            fh.write(body if isinstance(body, str) else json.dumps(body))
    return base


def page(results, nxt="absent"):
    doc = {"count": 9, "results": results}
    if nxt != "absent":
        doc["next"] = nxt
    return doc


def rec(name):
    return {"name": name, "mass": "70", "url": f"http://api/people/{name}/"}


def seqs(spark, base, starts):
    pages = read_pages(spark, starts, transport="file", base=base)
    named = page_records(pages).selectExpr("start", "seq", "get_json_object(record, '$.name') AS name")
    return sorted((r.start, r.seq, r.name) for r in named.collect())


def test_chain_order_duplicates_and_empty_pages(spark, tmp_path):
    base = site(tmp_path, {
        "http://a/1": page([rec("x"), rec("y")], "http://a/2"),
        "http://a/2": page([], "http://a/3"),
        "http://a/3": page([rec("y"), rec("z")], None),
        "http://b/1": page([rec("p")], ""),
        "http://c/1": page([rec("q")]),
    })
    got = seqs(spark, base, ["http://a/1", "http://b/1", "http://c/1"])
    assert got == [
        ("http://a/1", 1, "x"), ("http://a/1", 2, "y"), ("http://a/1", 3, "y"), ("http://a/1", 4, "z"),
        ("http://b/1", 1, "p"), ("http://c/1", 1, "q"),
    ]


@pytest.mark.parametrize(
    "pages",
    [
        {"http://a/1": page([rec("x")], "http://a/404")},
        {"http://a/1": page([rec("x")], "http://a/2"), "http://a/2": '{"results": [1, 2'},
        {"http://a/1": page([rec("x")], "http://a/2"), "http://a/2": {"detail": "upstream error"}},
        {"http://a/1": page([rec("x")], "http://a/2"), "http://a/2": page([rec("y")], "http://a/1")},
    ],
    ids=["missing_page", "bad_json", "no_results", "loop"],
)
def test_failed_chain_fails_and_lands_nothing(spark, tmp_path, pages):
    base = site(tmp_path, pages)
    zone = str(tmp_path / "zone")
    with pytest.raises(Exception):
        live_extract(spark, {"src": "http://a/1"}, zone, "2026-01-01 02:00:00", transport="file", base=base)
    assert not os.path.exists(os.path.join(zone, "raw", "src"))


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def numbered_site(tmp_path, n_pages, count, last_next=None):
    link = "http://a/people?page={}&size=2".format
    pages = {link(i): {"count": count, "results": [rec(f"p{i}a"), rec(f"p{i}b")], "next": link(i + 1)} for i in range(1, n_pages + 1)}
    pages[link(n_pages)]["next"] = last_next
    pages["http://a/people"] = pages.pop(link(1))
    return site(tmp_path, pages)


@pytest.mark.parametrize("count", [14, 9, 2])  # right, and announced too low
def test_numbered_pages_are_fetched_in_ranges(spark, tmp_path, count):
    base = numbered_site(tmp_path, 7, count)
    options = {"transport": "file", "base": base, "page_parameter": "page", "pages_per_task": "2"}
    ranged = read_pages(spark, ["http://a/people"], **options)
    assert ranged.rdd.getNumPartitions() == -(-count // 4)
    named = page_records(ranged).selectExpr("start", "seq", "get_json_object(record, '$.name') AS name")
    assert sorted((r.start, r.seq, r.name) for r in named.collect()) == seqs(spark, base, ["http://a/people"])


def test_fewer_numbered_pages_than_announced_fail(spark, tmp_path):
    options = {"transport": "file", "base": numbered_site(tmp_path, 4, 30), "page_parameter": "page", "pages_per_task": "2"}
    with pytest.raises(Exception, match="ends before|404"):
        read_pages(spark, ["http://a/people"], **options).collect()


def test_chains_without_page_numbers_stay_whole():
    page = {"count": 100, "results": [1, 2]}
    for onwards in (None, "", "http://a/next?cursor=xyz", "http://a/?page=5"):
        (whole,) = page_ranges("http://a/", {**page, "next": onwards}, "page", 10)
        assert (whole.url, whole.end) == ("http://a/", None)
