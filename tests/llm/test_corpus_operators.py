"""Corpus operators on small made-up rows, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapclean.llm import exact_dedup, ngram_join, packing, piece_encoding, quality, search, secret_scan, sharding, token_counts, url_filter
from snapclean.llm.pieces import SPACE, PieceModel, read_model
from snapclean.llm.selection import with_ids
from tests.conftest import data_dir

DOCUMENTS = "doc_id long, text string, lang string, score string, kept string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def folded(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Ids and texts: random words, copies in other cases, near copies, and odd cases."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [None, "", " ", "\n\t", "One", "one two  three", "ÉA É", "a" * 3000, "<s> <|endoftext|> ▁ x", "   spaced   out  ", "日本 語\U0001f600\x00"]
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(60)]
    texts += [" ".join(draw.choices(words, k=9000))]
    for text in texts[20:40]:
        parts = text.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        texts += [text.upper(), text, " ".join(parts), text + " " + " ".join(draw.choices(words, k=len(parts) // 4))]
    draw.shuffle(texts)
    return [(i * 7, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, text, None, "x", None) for i, text in rows], DOCUMENTS).repartition(3).cache()


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_pieces_equal_the_library(rows):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel.load(read_model(path))
    for _, text in rows:
        assert model.encode(text or "") == library.encode(text or "")
    counts = token_counts.PrefixCounts(model)
    for text in ("", "a  b", " Hello wörld\n\nthe  end ", "unbelievable!"):
        every = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counts.every_prefix(text) == every
        for budget in range(max(every) + 1):
            assert counts.fitting(text, budget) == max(i for i, n in enumerate(every) if n <= budget)


def test_long_runs_are_encoded_as_by_the_libraries():
    import sentencepiece
    import tiktoken
    import tokenizers

    path = tokenizer("piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel.load(read_model(path))
    for text in ("Contents" + "." * 5000 + "12", "!?" * 2000 + " x", "a" * 20_000, " " * 20_000 + "x"):
        assert model.encode(text) == library.encode(text)
        assert token_counts.PrefixCounts(model).total(text) == len(library.encode(text))
    ranks = packing.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    fast = tiktoken.Encoding("ranks", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for size in (1, 2, 4096, 4097, 4098, 8194, 1_500_000):
        for end in ("", "x", " x", "\n.") if size < 10_000 else ("x",):
            assert fast.encode_ordinary("a" + "\n" * size + end) == exact.encode("a" + "\n" * size + end, add_special_tokens=False).ids


def test_unigram_pieces_have_the_best_score():
    scores = {"a": -1.0, "b": -2.0, "ab": -2.5, "abb": -5.5, "ba": -1.2, SPACE: -1.0, SPACE + "a": -1.5}
    model = PieceModel({p: (i, s) for i, (p, s) in enumerate(scores.items())}, [], unknown_id=99, merges=False)

    def best(word):
        return 0.0 if not word else max(scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores)

    for word in ("abba", "aabbab", "bbbab", "b", "abbabba"):
        ids = model.encode(word)
        assert model.decode(ids) == word
        assert math.isclose(sum(scores[model.texts[i]] for i in ids), best(SPACE + word))


def test_encoding_round_trip_and_counts(documents, rows, nothing):
    path = tokenizer("piece_bpe_32k.model")
    encoded = piece_encoding.encode(documents, path).cache()
    assert {r.doc_id: r.text for r in piece_encoding.decode(encoded, path).collect()} == {i: (t or "").replace(SPACE, " ") for i, t in rows}
    totals = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(documents, path, 100).collect()}
    assert totals == {r.doc_id: (len((dict(rows)[r.doc_id] or "").encode()), r.n_tokens, r.n_tokens > 100) for r in encoded.collect()}
    assert piece_encoding.encode(nothing, path).count() == token_counts.count_tokens(nothing, path).count() == 0


def test_packing_places_every_id_once(documents, rows, nothing):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack(documents, tokenizer("byte_bpe_50k.tiktoken"), capacity=256).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for doc_id, text in rows:
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4"), 0
        for piece in sorted(by_document[doc_id], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    lengths = []
    for sequence in by_sequence.values():
        at = 0
        for piece in sorted(sequence, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        lengths.append(at)
    assert max(lengths) == 256 and sum(n < 256 for n in lengths) <= 3  # one for each partition
    assert packing.pack(nothing, tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_level_packer_follows_the_sum_of_squares():
    draw, packer = random.Random(1), packing.LevelPacker(12)
    for i in range(500):
        size, counts = draw.randint(1, 11), packer.counts.copy()
        options = {}
        for level in range(12 - size + 1):
            if level == 0 or counts[level]:
                after = counts.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 12
                options[level] = int((after**2).sum())
        packer.place(size, i)
        assert int((packer.counts**2).sum()) == min(options.values())


def test_shards_move_only_into_the_new_one(spark, documents, rows, nothing):
    found = sharding.shard(documents, sharding.even_tree(8)).collect()
    slots = defaultdict(list)
    for r in found:
        text = (dict(rows)[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text)) and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(found) == len(rows)
    tree = [sharding.Shard(0, 0, 0, 1.0), sharding.Shard(0, 1, 1, 2.0), sharding.Shard(1, 2, 2, 1.0)]
    counts = Counter(r[0] for r in spark.range(8000).select(sharding.shard_of(F.col("id"), tree)).collect())
    assert abs(counts[1] - 4000) < 250 and abs(counts[0] - 2000) < 250
    assert sharding.shard(nothing, tree).count() == 0


def test_exact_groups(documents, rows, nothing):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[folded(text or "").encode()].append(doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}
    assert sorted(tuple(r) for r in exact_dedup.exact_groups(documents).collect()) == sorted(want)
    repeated = documents.unionByName(documents)
    assert exact_dedup.exact_groups(repeated).filter("kept").count() == len(groups)
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_trie_spills_whole_subtrees():
    draw, trie, left = random.Random(2), exact_dedup.Trie(), {}
    keys = {bytes(draw.choices(b"abc", k=draw.randint(0, 9))) for _ in range(300)}
    for key in keys:
        trie.node(key).value = key
    left.update(trie.spill())
    assert left and len({key[:1] for key in left}) == 1
    assert left | dict(trie.walk(trie.root)) == {key: key for key in keys}


def near_by_hand(rows, percent=75):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", folded(text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    roots = {i: i for i in sets}

    def root(i):
        return i if roots[i] == i else root(roots[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                roots[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_near_groups(documents, rows, nothing, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)  # small blocks: groups are joined in pairs of them
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_groups(documents).collect()} == near_by_hand(rows)
    assert ngram_join.near_groups(nothing).count() == 0


def test_search_equals_scoring_every_document(spark, nothing):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(draw.choices(words, weights=range(1, 61), k=draw.randint(0, 40)))) for i in range(300)] + [(300, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    counts = {i: Counter((text or "").split()) for i, text in rows}
    df = Counter(word for c in counts.values() for word in c)
    average = sum(c.total() for c in counts.values()) / len(counts)
    found = defaultdict(list)
    for r in search.similar_documents(documents, documents.filter("doc_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((round(r.score, 9), r.doc_id))
    for query in range(0, 301, 10):
        weights = {w: 9 * n / (8 + n) * math.log(1 + (len(rows) - df[w] + 0.5) / (df[w] + 0.5)) for w, n in counts[query].items()}
        score = lambda c: sum(v * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / average)) for w, v in weights.items() if c[w])
        want = sorted(((-round(score(c), 9), i) for i, c in counts.items() if score(c) > 0))[:5]
        assert found[query] == [(-s, i) for s, i in want]
    assert search.similar_documents(nothing, nothing).count() == 0


def test_search_tasks_read_no_null_lists(spark):
    index = spark.createDataFrame([(0, None, 1, 2, b""), (0, 7, 1, 0, b"")], search.SCHEMA)
    weighed = spark.createDataFrame([(5, [(7, 1.0)])], "query_id long, terms array<struct<term: long, weight: double>>")
    sent = search.sent_rows(index, weighed, spark.createDataFrame([(0, 0)], "shard long, part long"))
    assert [(r.kind, r.terms, r.weights) for r in sent.collect()] == [(search.DOCUMENTS, [], []), (search.POSTINGS, [], []), (search.QUERIES, [7], [1.0])]


def test_search_asks_for_every_term(spark):
    rare, common = [f"rare{i}" for i in range(20)], [f"common{i}" for i in range(40)]
    rows = [(0, " ".join(rare + common)), (1, " ".join(rare[:2])), (2, " ".join(common))] + [(i, common[i % 40]) for i in range(3, 120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.rank for r in search.similar_documents(documents, documents.filter("doc_id = 0"), k=200).collect()}
    assert len(found) == len(rows) and found[0] == 1 and found[2] == 2


def test_secrets(spark, nothing):
    # All keys and passwords here are made up for the test.
    key = "AKIA" + "Q7" * 8
    text = f"é my Token = 'abcdefghijkl' and password: short, {key} x 0123456789abcdef"
    spans = secret_scan.pattern_spans(text)
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [("assign", "Token = 'abcdefghijkl"), ("access", key), ("hex", "0123456789abcdef")]
    assert secret_scan.pattern_spans("token: secret:abcdefghijklmn") == []
    assert secret_scan.masked(text, spans) == "é my [secret]' and password: short, [secret] x [secret]"
    draw = random.Random(3)
    rows = [(i, f"word more token = {''.join(draw.choices('0123456789abcdef', k=32))} end" if i % 2 else f"call {draw.randint(10**9, 10**10)}-{draw.randint(1000, 9999)}.example.com now") for i in range(400)]
    documents = spark.createDataFrame([*rows, (None, None), (401, None)], "doc_id long, text string")
    network = secret_scan.fit_network(documents)
    assert network.false_positives < 0.05
    scanned = {r.doc_id: r for r in secret_scan.scan(documents, network).collect()}
    assert len(scanned) == 402 and scanned[401].base_sha256 == hashlib.sha256(b"").hexdigest() and scanned[1].n_assign == 1
    assert secret_scan.mask(documents, network).filter("text like '%[secret]%'").count() == 200
    assert secret_scan.scan(nothing, secret_scan.fit_network(nothing)).count() == 0


def test_quality_on_held_out_labels(spark, nothing):
    documents, labels = (spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{name}.parquet")) for name in ("documents", "labels"))
    unseen = F.col("doc_id") % 3 == 1
    model = quality.fit_model(documents, labels, learnable=~unseen)
    scored = quality.score(documents.filter(unseen), model).join(labels, "doc_id").toPandas()
    good, poor = scored.score[scored.quality == 1].to_numpy(), scored.score[scored.quality == 0].to_numpy()
    assert (good[:, None] > poor[None, :]).mean() > 0.97 and (good >= 0.5).mean() > 0.95
    assert quality.fit_model(nothing, labels).score(np.zeros(0, np.int32)) == 0.5
    assert quality.score(nothing, model).count() == 0
    assert 0 <= quality.score(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().score <= 1


def test_urls(spark):
    R = url_filter.Rule
    rules = [R("net", "/", "block"), R("example.net", "/en/", "allow"), R("org", "/good/", "allow")]
    rows = [(1, "http://A.Example.NET/en/1?x"), (2, "https://b.net/en/"), (3, "http://net"), (4, None), (5, "no scheme.net/"), (6, "http://xexample.net/en/1#a"), (7, "http://a.org/good/x/://b"), (8, "http://h?q/")]
    rows += [(100 + i, f"http://nice{i % 7}.org/good/{i}") for i in range(50)] + [(200 + i, f"http://spam{i % 7}.net/win/{i}") for i in range(50)]
    rows += [(300, "http://nice3.com/good/5"), (301, "http://spam3.com/win/5")]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(found) == len(rows)
    parts = {i: (found[i].host, found[i].path, found[i].rule) for i in range(1, 9)}
    assert parts == {
        1: ("a.example.net", "/en/1", "example.net/en/"), 2: ("b.net", "/en/", "net/"), 3: ("net", "", None), 4: ("", "", None),
        5: ("", "", None), 6: ("xexample.net", "/en/1", "net/"), 7: ("a.org", "/good/x/://b", "org/good/"), 8: ("h", "", None),
    }
    assert (found[1].verdict, found[2].verdict, found[300].verdict, found[301].verdict) == ("allow", "block", "allow", "block")
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_chosen_documents_are_whole(spark):
    documents = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "doc_id long, text string")
    ids = spark.createDataFrame([(1,), (3,)], "doc_id long")
    assert sorted((r.text for r in with_ids(documents, ids).collect())) == ["a", "c", "c"]


def test_deduplication_keeps_texts_that_share_an_id(spark):
    import corpus_pipeline

    draw = random.Random(8)
    first, second, third, fourth = (" ".join(f"w{draw.randint(0, 10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(1, first), (1, second), (1, second), (2, second.upper()), (None, third), (None, third), (None, fourth), (3, third + " end")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    exact = corpus_pipeline.drop_exact_copies(spark, documents, "").cache()
    assert sorted((r.doc_id or 0, r.text) for r in exact.collect()) == sorted([(1, first), (2, second.upper()), (0, third), (0, fourth), (3, third + " end")])
    clashing = spark.createDataFrame([(1, first), (1, second), (None, third), (None, fourth), (3, third + " end")], documents.schema)
    near = corpus_pipeline.drop_near_copies(spark, clashing, "")
    assert near.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text) for r in near.collect()) == sorted([(1, first), (1, second), (0, fourth), (3, third + " end")])
