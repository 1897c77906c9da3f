"""Groups of near copies when ids are negative, and documents whose columns have the names that operators use.
All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from snapclean.llm.ngram_join import PrefixTree, near_groups


@pytest.mark.parametrize("seed", range(40))
def test_tree_links_sets_of_any_id(seed):
    draw = random.Random(seed)
    sets = {i: sorted(draw.sample(range(9), draw.randint(1, 8))) for i in range(-3, 12)}
    tree, label = PrefixTree(75), {i: i for i in sets}
    for i in draw.sample(sorted(sets), len(sets)):
        tree.add(i, len(sets[i]), sets[i])
    for i, one in sets.items():
        for j, two in sets.items():
            shared = len({*one} & {*two})
            if 100 * shared >= 75 * (len(one) + len(two) - shared):
                low, high = sorted((label[i], label[j]))
                label = {k: low if x == high else x for k, x in label.items()}
    assert {i: tree.root(i) for i in sets} == label


def test_long_words_that_differ_are_not_copies(spark):
    one, two = "a", "b"
    for _ in range(12):
        one, two = one + two, two + one
    documents = spark.createDataFrame([(-1, one), (0, two), (1, one.upper())], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_groups(documents).collect()} == {-1: -1, 0: 0, 1: -1}


def test_columns_of_any_name_come_through(spark):
    words = [f"w{i}" for i in range(400)]
    draw = random.Random(2)
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(12)]
    texts += [texts[0], texts[1].upper(), texts[2] + " more", None, ""]
    names = ["text_sha256", "digest", "number", "original_id", "component_id", "shared_id", "count"]
    schema = "doc_id long, text string, " + ", ".join(f"{n} string" for n in names)
    rows = [(i if i != 5 else 6, text, *[f"{n}{i}" for n in names]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, schema)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, "").cache()
        assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        assert {tuple(r) for r in docs.collect()} <= set(rows)
    kept = sorted(int(r.digest.removeprefix("digest")) for r in docs.collect())
    assert kept == [2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 16]  # the greatest id of equal texts, the smallest of near ones
