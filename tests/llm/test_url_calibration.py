"""Where urls without a rule are cut, on scores and urls made up for the tests."""

from __future__ import annotations

import random

from snapclean.llm.url_filter import Rule, _cut, judge


def test_the_cut_is_the_middle_of_the_gap(spark):
    schema = "ratio double, allowed long, blocked long"
    scored = spark.createDataFrame([(2.0, 5, 0), (1.0, 1, 0), (0.9, 0, 0), (-0.5, 0, 0), (-1.0, 0, 3), (-3.0, 0, 1)], schema)
    assert abs(_cut(scored)) < 1e-9
    assert _cut(scored.filter("blocked = 0")) == 0.0
    assert _cut(scored.limit(0)) == 0.0


def test_urls_without_a_rule_go_with_those_they_resemble(spark):
    made = random.Random(5)
    words = {"allow": ["garden", "recipes", "library", "history", "museum"], "block": ["casino", "jackpot", "xxbet", "slots", "poker"]}
    hosts = {"allow": "good.example", "block": "bad.example"}
    rows, expected = [], {}
    for number in range(3000):
        kind = made.choice(["allow", "block"])
        path = "/".join(made.choices(words[kind], k=3))
        ruled = number % 3 > 0
        host = hosts[kind] if ruled else "other.example"
        rows.append((number, f"https://{host}/{path}/{number}"))
        if not ruled:
            expected[number] = kind
    rules = [Rule("good.example", "/", "allow"), Rule("bad.example", "/", "block")]
    verdicts = {r.page_id: r.verdict for r in judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(verdicts) == len(rows)
    right = sum(verdicts[number] == kind for number, kind in expected.items())
    assert right >= 0.95 * len(expected)
