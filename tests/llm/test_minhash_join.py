"""Near copies by shared signature coordinates, on small made-up documents, against every pair of sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from snapclean.operators.components import dealt_anew
from snapclean.llm.minhash_join import ShingleSets, connect, least_matches, near_groups, signatures
from snapclean.llm.shingles import Shingler


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows, percent):
    """Component ids from comparing every two documents with an id of their own."""
    sets = [shingles(text) for _, text, *_ in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and label[i] != label[j] and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                label = [label[i] if x == label[j] else x for x in label]
    smallest = {}
    for (doc_id, *_), x in zip(rows, label, strict=True):
        smallest[x] = min([i for i in (doc_id, smallest.get(x)) if i is not None], default=None)
    return sorted((str(r[0]), len(s), smallest[x], smallest[x] is not None and r[0] == smallest[x]) for r, s, x in zip(rows, sets, label, strict=True))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: unrelated ones, chains of small changes, a passage that many share, copies, odd cases."""
    draw = random.Random(8)
    words = ["w%d" % i for i in range(3000)]
    texts = [None, "", " \n", "one", "One", "one two", "x" * 5000, "x" * 5000 + "y", "▁ é 日本"]
    passage = draw.choices(words, k=60)
    for _ in range(40):
        texts.append(" ".join(passage + draw.choices(words, k=draw.randint(5, 80))))
    for _ in range(25):
        parts = draw.choices(words, k=draw.randint(20, 200))
        for _ in range(draw.randint(1, 8)):
            parts = list(parts)
            for _ in range(draw.randint(0, 3)):
                parts[draw.randrange(len(parts))] = draw.choice(words)
            texts.append(" ".join(parts))
    hub = draw.choices(words, k=150)
    for i in range(90):  # a large group around one text
        texts.append(" ".join(hub[:i] + ["changed%d" % (i % 40)] + hub[i + 1 :]))
    texts += [texts[50].upper(), texts[60]]
    draw.shuffle(texts)
    return [(None if i % 37 == 5 else i - 20, text, "d", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("blocks", [{}, {"signature_block": 640, "shingle_block": 12_000}])
def test_equals_comparing_every_pair(spark, rows, blocks):
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string, node int").repartition(4)
    found = sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in near_groups(documents, **blocks).collect())
    assert found == expected(rows, 85)


def test_nothing_gives_nothing(spark):
    assert near_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 63, (200, 1000), dtype=np.uint64)
    one, two = signatures([v[:850] for v in values]), signatures([v[:1000] for v in values])
    assert abs((one == two).mean() - 0.85) < 0.01
    assert ((one == two).sum(axis=1) >= least_matches(85)).all()


def test_links_connect_what_is_linked():
    sets = [np.array(s, dtype=np.uint64).tobytes() for s in ([1, 2, 3], [7], [1, 2, 3, 4], [7], [2, 3, 4], [9])]
    links = connect(np.arange(6), ShingleSets(75, sets).linked)
    assert sorted(map(sorted, links)) == [[0, 2], [1, 3], [2, 4]]


def test_long_regular_words_have_hashes_of_their_own():
    one, two = "a", "b"
    for _ in range(12):
        one, two = one + two, two + one
    assert not np.array_equal(*Shingler().sets([one.encode(), two.encode()]))


def test_hot_keys_are_shuffled_on_both_sides(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("id % 3 AS a", "id AS b")
        plan = dealt_anew(rows, "a").join(dealt_anew(rows.groupBy("a").count(), "a"), "a")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 3
