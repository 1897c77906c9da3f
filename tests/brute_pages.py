"""A plain-Python walk of the fetch log, used as the expected result of the page queries."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

FIELDS = ("name", "height", "mass", "hair_color", "skin_color", "eye_color", "birth_year", "gender")


def load(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def readable(page) -> bool:
    doc = load(page["body"])
    return page["http_status"] == 200 and isinstance(doc, dict) and isinstance(doc.get("results"), list)


def problem(page):
    doc = load(page["body"])
    if page["http_status"] != 200:
        return "http_error"
    if not isinstance(doc, dict):
        return "bad_json"
    if not isinstance(doc.get("results"), list):
        return "no_results"
    return None


def next_kind(doc):
    if not isinstance(doc, dict):
        return None
    if "next" not in doc:
        return "absent"
    n = doc["next"]
    if n is None:
        return "null"
    if isinstance(n, str):
        return "empty" if n == "" else "link"
    return "other"


def next_link(doc):
    n = doc.get("next") if isinstance(doc, dict) else None
    return n if isinstance(n, str) and n else None


def walk(pages: list[dict]):
    """Per run: (report row, chain rows, landed records)."""
    runs = defaultdict(list)
    for p in pages:
        runs[p["run_id"]].append(p)
    out = {}
    for run, rows in runs.items():
        by_url = {}
        for p in sorted(rows, key=lambda r: r["fetch_id"]):
            by_url[p["page_url"]] = p
        start = min(r["start_url"] for r in rows)
        chain, reason, url, seen = [], None, start, set()
        if url not in by_url:
            reason = "missing_page"
        while reason is None and url is not None:
            p = by_url[url]
            seen.add(url)
            chain.append(p)
            if not readable(p):
                reason = problem(p)
                break
            nxt = next_link(load(p["body"]))
            if nxt is None:
                break
            if nxt not in by_url:
                reason = "missing_page"
            elif nxt in seen:
                reason = "cycle"
            url = nxt
        records = []
        if reason is None:
            for p in chain:
                records += load(p["body"])["results"]
            if not records:
                reason = "no_records"
        status = "landed" if reason is None else "failed"
        out[run] = {
            "report": (run, status, reason, len(chain), len(records) if reason is None else 0),
            "chain": [(run, i + 1, p["page_url"], p["fetch_id"], next_link(load(p["body"]))) for i, p in enumerate(chain)],
            "records": records if reason is None else [],
            "by_url": by_url,
        }
    return out


def canon(value) -> str:
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


def counter(rows) -> Counter:
    return Counter(rows)
