"""Alignment of two tokenizers on small made-up texts, against their libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np

from snapclean.llm.tokenizer_alignment import align, merge_runs


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts):
    """Per text: both id lists, groups and links, token by token."""
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    # The byte-level alphabet: printable characters stand for themselves, the others for 256 and above.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    out = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            out.append(([], [], "", []))
            continue
        groups, links, i, j, end_a, end_b = [([], [])], [], 0, 0, 0, 0
        while i < len(ids_a) or j < len(ids_b):
            if end_a <= end_b and i < len(ids_a) and not (end_a == end_b and groups[-1][0]):
                groups[-1][0].append(ids_a[i])
                end_a, i = end_a + len(bytes_a[i]), i + 1
            else:
                groups[-1][1].append(ids_b[j])
                end_b, j = end_b + len(bytes_b[j]), j + 1
            if end_a == end_b:
                links.append((ids_a[i - 1], ids_b[j - 1]))
                groups.append(([], []))
        out.append((ids_a, ids_b, ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[:-1]), links))
    return out


def test_equals_aligning_token_by_token(spark):
    draw = random.Random(6)
    words = ["the", "unbelievable", "Straße", "日本語", "\U0001f600", "<|endoftext|>", "<s>", "  ", "x\x00y", "don't", "1234567", "\n\n", "naïve"]
    texts = [None, "", " ", "a ▁ b", "▁", "a" * 4000, " " * 3000, "the " * 3000]
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    texts += texts[:12]
    rows = [(None if i == 9 else i // 2, text, "x", 1) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a string, part int").repartition(5)
    plain = plain_alignment(texts)
    counts = Counter(link for *_, links in plain for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = Counter(
        (row[0], len(a), len(b), len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if a else "")
        for row, (a, b, groups, links) in zip(rows, plain, strict=True)
    )
    assert Counter(tuple(r) for r in align(documents, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model")).collect()) == want
    assert sum(1 for a, *_ in plain if a) > 60


def test_nothing_gives_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert align(nothing, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model")).collect() == []


def test_runs_merge_to_their_sums():
    runs = [(np.array([1, 5, 9]), np.array([1, 1, 2])), (np.array([5]), np.array([4])), (np.array([0, 9]), np.array([3, 3]))]
    keys, counts = merge_runs(runs)
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == {0: 3, 1: 1, 5: 5, 9: 5}
