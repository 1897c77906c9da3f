"""All stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_what_is_kept_is_packed_whole(spark, tmp_path):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(10)]
    texts += [texts[0], texts[1] + " more", "the token = 9c8b45435718dcc700c184a7e303cdc64c6a8f7f ends", "", None]
    spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14}
    for doc_id in {r.doc_id for r in packed}:
        own = sorted((r.start, r.length, r.doc_tokens) for r in packed if r.doc_id == doc_id)
        assert [start for start, _, _ in own] == [sum(length for _, length, _ in own[:i]) for i in range(len(own))]
        assert sum(length for _, length, _ in own) == own[0][2]
    assert {r.doc_tokens for r in packed if r.doc_id == 14} == {1}
