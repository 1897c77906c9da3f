"""Secrets in texts: fixed patterns, and a character convolutional network for what they miss.

Three patterns always count as findings: assignments of a value to a telling name, access key ids and
long hexadecimal runs. Every candidate, a long run of key characters with a digit, is also judged by a
small convolutional network that reads all of it with the characters around it, and the network adds those that no
pattern finds.

The network learns from findings of the corpus, labelled by the patterns. So that it recognises secrets of other
forms, a finding's value stands in its text without the telling name or prefix, and again as random characters of
wider alphabets. Candidates that no pattern finds are harmless examples unless they look like keys themselves; words
of the corpus joined with signs and numbers are more of them. The threshold lies where the network still
recognises nearly all secrets among examples that it has not been fitted on.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Shortest value of an assignment, and shortest other candidate.
SHORTEST = 12
KINDS = ("assign", "access", "hex", "model")
DIGIT_ON = re.compile(r"[0-9][A-Za-z0-9+/_.=-]*")
KEY_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
#: Characters that the network sees before and after a candidate, and in one piece.
BEFORE, AFTER, PIECE = 24, 8, 88
#: Texts that the network is fitted on at most, and examples from each; both are chosen by hashes, the examples
#: from the whole text.
FITTED_ON, EXAMPLES = 20_000, 24
#: Share of unseen secrets that the threshold must recognise.
RECALL = 0.98
#: Alphabets of secrets.
ALPHABETS = ["0123456789abcdef", string.ascii_lowercase + string.digits, string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/_-", string.ascii_uppercase + string.digits]
SOLID = re.compile(r"[A-Za-z0-9]{16,}")
MASK = "[secret]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Findings of the three patterns, by start and then kind. Positions are code points."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of at least ``SHORTEST`` key characters with a digit among them."""
    found, upto = [], 0
    for match in DIGIT_ON.finditer(text):
        start, end = match.span()
        while start > upto and text[start - 1] in KEY_CHARACTERS:
            start -= 1
        upto = end
        if end - start >= SHORTEST:
            found.append((start, end))
    return found


def view(before: str, candidate: str, after: str) -> bytes:
    """Character codes of a whole candidate and of what surrounds it; 0 where there is no text and 127 for
    characters beyond ASCII."""
    codes = np.frombuffer((before[-BEFORE:] + candidate + after[:AFTER]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    padded = np.zeros(BEFORE - min(len(before), BEFORE) + len(codes), dtype=np.uint8)
    padded[len(padded) - len(codes) :] = np.minimum(codes, 127)
    return padded.tobytes()


class CharacterNetwork:
    """Character vectors, one convolution, its greatest response over all positions, a logistic unit. Views of any
    length are read in pieces that overlap, so that every position counts."""

    def __init__(self, size: int = 8, width: int = 5, filters: int = 24, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.width = width
        self.weights = [draw.normal(0, 0.3, (128, size)), draw.normal(0, (width * size) ** -0.5, (width * size, filters)), np.zeros(filters), draw.normal(0, filters**-0.5, filters), np.zeros(1)]
        self.threshold = 1.1  # until it is fitted, nothing counts
        self.false_positives = 0.0  # share of unseen harmless examples above the threshold

    def pieces(self, views: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All views cut into pieces, and where each view's pieces begin."""
        step = PIECE - self.width + 1
        counts = [max(1, -(-(len(v) - self.width + 1) // step)) for v in views]
        cut = b"".join(v[i * step : i * step + PIECE].ljust(PIECE, b"\0") for v, n in zip(views, counts, strict=True) for i in range(n))
        return np.frombuffer(cut, dtype=np.uint8).reshape(-1, PIECE), np.cumsum([0, *counts[:-1]])

    def _responses(self, pieces: np.ndarray):
        vectors, kernel, shift, _, _ = self.weights
        places = np.lib.stride_tricks.sliding_window_view(pieces, self.width, axis=1)
        patches = vectors[places].reshape(*places.shape[:2], -1)
        responses = np.maximum(patches @ kernel + shift, 0)
        top = responses.argmax(axis=1)
        return places, patches, top, np.take_along_axis(responses, top[:, None, :], axis=1)[:, 0]

    def _judged(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights[3] + self.weights[4], -30, 30)))

    def predict(self, views: list[bytes]) -> np.ndarray:
        """Probabilities; 512 pieces are read at a time."""
        if not views:
            return np.zeros(0)
        pieces, starts = self.pieces(views)
        pooled = np.concatenate([self._responses(pieces[i : i + 512])[-1] for i in range(0, len(pieces), 512)])
        return self._judged(np.maximum.reduceat(pooled, starts))

    def fit(self, views: list[bytes], labels: np.ndarray, steps: int = 1500, rate: float = 0.01, seed: int = 5) -> None:
        """At least ``steps`` steps of Adam on the log loss, both labels weighing the same."""
        draw, step, batches = np.random.default_rng(seed), 0, -(-len(views) // 96)
        means, squares = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        for _ in range(-(-steps // batches)):
            order = draw.permutation(len(views))
            for chosen in np.array_split(order, batches):
                pieces, starts = self.pieces([views[i] for i in chosen])
                places, patches, top, greatest = self._responses(pieces)
                pooled = np.maximum.reduceat(greatest, starts)
                # The piece that has each filter's greatest response
                own = np.repeat(pooled, np.diff(starts, append=len(pieces)), axis=0)
                rows = np.minimum.reduceat(np.where(greatest == own, np.arange(len(pieces))[:, None], len(pieces)), starts)
                top = np.take_along_axis(top, rows, axis=0)
                error = (self._judged(pooled) - labels[chosen]) * weight[chosen] / len(chosen)
                back = error[:, None] * self.weights[3] * (pooled > 0)
                kernel = np.einsum("nf,nfp->pf", back, patches[rows, top])
                letters = np.zeros_like(self.weights[0])
                np.add.at(letters, places[rows, top], (back[:, :, None] * self.weights[1].T).reshape(*top.shape, self.width, -1))
                step += 1
                for i, gradient in enumerate((letters, kernel, back.sum(axis=0), pooled.T @ error, np.array([error.sum()]))):
                    means[i] = 0.9 * means[i] + 0.1 * gradient
                    squares[i] = 0.999 * squares[i] + 0.001 * gradient**2
                    self.weights[i] -= rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, views: list[bytes], labels: np.ndarray, recall: float = RECALL) -> None:
        """Set the threshold between the scores of harmless examples and the highest one that recognises the
        share ``recall`` of the secrets given: halfway, so that secrets of other forms have room too."""
        scores = self.predict(views)
        secrets, harmless = np.sort(scores[labels == 1]), scores[labels == 0]
        if len(secrets):
            highest = secrets[int((1 - recall) * len(secrets))]
            below = np.max(harmless[harmless < highest], initial=1e-6)
            odds = [np.log(p / (1 - p)) for p in np.clip([below, highest], 1e-6, 1 - 1e-6)]
            self.threshold = float(1 / (1 + np.exp(-np.mean(odds))))
            self.false_positives = float((harmless >= self.threshold).mean()) if len(harmless) else 0.0


def key_like(candidate: str) -> bool:
    """Whether a candidate has a long solid part in which digits and letters keep changing places, as in keys."""
    return any(len(re.findall(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]", part)) >= 4 for part in SOLID.findall(candidate))


def examples(text: str) -> list[tuple[bytes, int]]:
    """Views of a text's candidates with their labels, and of secrets and harmless runs made from it. What is made
    stands between ordinary words of the text either way, so that only the run itself tells them apart."""
    draw, spans, found = random.Random(len(text)), pattern_spans(text), []
    words = re.findall("[A-Za-z]{2,}", text)

    def among_words(run: str) -> bytes:
        at = draw.randrange(len(words) - 8)
        ends = draw.choice([(" ", " "), (" ", ". "), ("(", ") "), ('"', '" '), (": ", "\n"), ("\n", "\n")])
        return view(" ".join(words[at : at + 5]) + ends[0], run, ends[1] + " ".join(words[at + 5 : at + 8]))

    for start, end in candidates(text):
        if not any(s.start < end and start < s.end for s in spans) and not key_like(text[start:end]):
            found.append((view(text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER]), 0))
    if len(words) <= 8:
        return found
    for start, end in ((s.start, s.end) for s in spans):
        value = re.split("[:=]", text[start:end])[-1].strip("\"' ").removeprefix("AKIA")
        if not value.isdigit():  # such a run may be anything
            found.append((among_words(value), 1))
            found += [(among_words("".join(draw.choices(alphabet, k=draw.randint(20, 64)))), 1) for alphabet in ALPHABETS * 4]
    for _ in range(2):
        at = draw.randrange(len(words) - 4)
        parts = [*words[at : at + draw.randint(1, 4)], str(draw.randrange(10 ** draw.randint(1, 8)))]
        if draw.random() < 0.3:
            parts = [str(draw.randrange(10 ** draw.randint(1, 4))) for _ in range(draw.randint(3, 5))]
        draw.shuffle(parts)
        joined = draw.choice("-_./=").join(parts)
        if len(joined) >= SHORTEST:
            found.append((among_words(joined), 0))
    return found


def fit_network(documents: DataFrame, fitted_on: int = FITTED_ON) -> CharacterNetwork:
    """Fit on three quarters of the examples in at most ``fitted_on`` documents and calibrate on the rest. Ids are
    chosen before any text is read, and only up to ``EXAMPLES`` views of a text reach the driver. Without
    examples of both labels the network finds nothing."""
    ids = documents.select(F.col("doc_id").cast("long")).filter("doc_id is not null")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fitted_on).distinct()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(hashlib.md5(b"%d" % doc_id + v).digest(), v, label) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for v, label in sorted(examples(text), key=lambda e: crc32(e[0]))[:EXAMPLES]]
            keys, views, labels = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(views, pa.binary()), pa.array(labels, pa.int32())], names=["key", "view", "label"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = sorted((bytes(r[0]), bytes(r[1]), r[2]) for r in texts.select("doc_id", "text").mapInArrow(found, "key binary, view binary, label int").collect())
    network, views, labels = CharacterNetwork(), [r[1] for r in rows], np.array([r[2] for r in rows], dtype=np.int64)
    unseen = len(rows) // 4
    if len(set(labels[unseen:])) == 2:
        network.fit(views[unseen:], labels[unseen:])
        network.calibrate(views[:unseen], labels[:unseen])
    return network


def find(texts: list[str], network: CharacterNetwork) -> tuple[list[list[Span]], list[int]]:
    """All spans of each text, the patterns' and those that the network adds where none of them lies; and how many
    of each text's candidates the network takes for secrets."""
    found, recognised = [pattern_spans(text) for text in texts], [0] * len(texts)
    asked = [(i, *c) for i, text in enumerate(texts) for c in candidates(text)]
    views = [view(texts[i][max(0, start - BEFORE) : start], texts[i][start:end], texts[i][end : end + AFTER]) for i, start, end in asked]
    added = [[] for _ in texts]
    for (i, start, end), yes in zip(asked, network.predict(views) >= network.threshold, strict=True):
        if yes:
            recognised[i] += 1
            if not any(s.start < end and start < s.end for s in found[i]):
                added[i].append(Span("model", start, end))
    return [sorted(spans + more, key=lambda s: (s.start, KINDS.index(s.kind))) for spans, more in zip(found, added, strict=True)], recognised


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan(documents: DataFrame, network: CharacterNetwork) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, the patterns' finding counts ``n_assign``, ``n_access`` and
    ``n_hex``, ``base_sha256`` (hex, of their joined spans), ``spans`` (all, as ``kind:start:end``
    in code points, joined by commas) and ``n_model``, how many candidates the network takes for secrets,
    found by a pattern or not.

    A null text counts as empty; repeated rows stay repeated; no rows give no rows. Only ``doc_id``
    and ``text`` are read. One narrow stage."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, recognised = find([text or "" for text in batch.column(1).to_pylist()], network)
            base = [_joined([s for s in spans if s.kind != "model"]) for spans in found]
            counts = [pa.array([sum(s.kind == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS[:3]]
            digests = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, digests, pa.array(map(_joined, found), pa.string()), pa.array(recognised, pa.int64())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_model"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_model long"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scanned, schema)


def masked(text: str, spans: list[Span]) -> str:
    """The text with ``MASK`` for each stretch that spans cover."""
    out, upto = [], 0
    for _, start, end in spans:
        if start >= upto:
            out += [text[upto:start], MASK]
        upto = max(upto, end)
    return "".join([*out, text[upto:]])


def mask(documents: DataFrame, network: CharacterNetwork) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``MASK``. All rows and other columns
    stay; null texts stay null."""
    names = documents.columns
    at = names.index("text")

    def hidden(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found, _ = find([text or "" for text in texts], network)
            clean = pa.array([None if t is None else masked(t, spans) for t, spans in zip(texts, found, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([clean if i == at else column for i, column in enumerate(batch.columns)], names=names)

    return documents.mapInArrow(hidden, documents.schema)
