"""Differences between sources, on small made-up documents, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from snapclean.llm.source_divergence import divergence, merged, term_frequencies

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string, shard int"


def expected(rows, least, top):
    """Every group against every other and against its language, term by term."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    out = set()
    share = lambda count, total, v: 1 + 1_000_000_000 * (count + 2) // (total + 2 * v)
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {lang for lang, _ in counts}:
        terms = [t for t, n in holding[lang].items() if n >= least]
        sources = {s: [counts[lang, s][t] for t in terms] for l, s in counts if l == lang}
        shares = {s: [share(c, sum(own), len(terms)) for c in own] for s, own in sources.items()}
        whole = [sum(x) for x in zip(*sources.values(), strict=True)]
        every = [share(c, sum(whole), len(terms)) for c in whole]
        for source, own in sources.items():
            pairs = [(-sum(map(distance, shares[source], shares[o])), o.encode(), o) for o in sources if o != source]
            typical = [(-distance(p, q), t.encode(), t) for t, c, p, q in zip(terms, own, shares[source], every, strict=True) if c and p > q]
            for part, found in (("pair", pairs), ("term", sorted(typical)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(found), 1)}
    return out


def test_equals_comparing_every_term(spark):
    draw = random.Random(5)
    words = ["the", "The", "Éa", "éa", "日本", "x" * 5000, "don't", "a_b", *("".join(draw.choices("abcd", k=3)) for _ in range(60))]
    rows = [(None, None, None, None, "t", None, 1), (1, "", "en", "quiet", None, "v", 2), (1, "12 -- 34", "xx", "alone", None, None, None)]
    for i in range(300):
        source = "hot" if i % 3 else draw.choice(["a", "b", None, "é"])
        rows.append((i, " ".join(draw.choices(words[: 20 + 10 * (i % 5)], k=draw.randint(0, 40))), draw.choice(["en", "de", None]), source, "t", "v", 0))
    documents = spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(4)
    assert {tuple(r) for r in divergence(documents, 5, 7).collect()} == expected(rows + rows[:20], 5, 7)


def test_blocks_of_any_size_give_the_same_frequencies(spark):
    rows = [(i, f"common w{chr(97 + i % 7)} w{chr(97 + i % 3)}", "en", f"s{i % 4}", None, None, None) for i in range(80)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [{(r.lang, r.term): dict(zip(r.sources, r.counts, strict=True)) for r in term_frequencies(documents, 1, block).collect()} for block in (1, 10, 1000)]
    assert found[0] == found[1] == found[2]
    assert found[0]["en", "common"] == {f"s{i}": 20 for i in range(4)}


def test_nothing_gives_nothing(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_chunks_merge_in_term_order():
    chunks = [(["a", "c", "x"], ["s"] * 3, [1, 2, 3], [1] * 3), (["a"], ["t"], [4], [2]), (["b", "c"], ["t"] * 2, [5, 6], [1] * 2), (["d"], ["s"], [7], [1])]
    assert list(merged(chunks, 1)) == [("a", {"s": 1, "t": 4}), ("b", {"t": 5}), ("c", {"s": 2, "t": 6}), ("d", {"s": 7}), ("x", {"s": 3})]
    assert list(merged(chunks, 3)) == [("a", {"s": 1, "t": 4})]
    assert list(merged([], 1)) == []
