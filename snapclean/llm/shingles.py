"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

WORDS = 5
#: Longer words are hashed by themselves: sums of powers can agree for long words of a regular build.
SUMMED_BYTES = 64
#: Bytes of text hashed together; longer texts are hashed by themselves.
TOGETHER = 1 << 21

#: By byte, whether it separates words: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of a value changes about half of the result's bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Hashes words by sums over prefix sums of their bytes, then combines neighbouring words."""

    def __init__(self, separators: np.ndarray = WHITE_SPACE):
        self.separators = separators
        self.values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]
        self.up, self.down = _powers(_BASE, TOGETHER), _powers(_INVERSE, TOGETHER)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words (A-Z lower-cased, between separators), and where each text's begin."""
        data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        edges = np.flatnonzero(np.diff(np.concatenate([[True], self.separators[data]])))
        starts, ends = edges[::2], edges[1::2]
        hashes = mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts > SUMMED_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes().lower())
        firsts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return hashes, np.searchsorted(starts, firsts)

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """For each text its sorted distinct shingles of ``WORDS`` words. A text with fewer words is
        one shingle; a text without words has none."""
        at = 0
        while at < len(texts):
            upto, size = at + 1, len(texts[at])
            while upto < len(texts) and size + len(texts[upto]) < TOGETHER // 2:
                size += len(texts[upto]) + 1
                upto += 1
            hashes, firsts = self.words(texts[at:upto])
            runs = np.zeros(max(len(hashes) - WORDS + 1, 0), dtype=np.uint64)
            for k, factor in enumerate(_PLACES):
                runs += hashes[k : k + len(runs)] * factor
            runs = mixed(runs)
            for first, end in zip(firsts[:-1], firsts[1:], strict=True):
                if end - first >= WORDS:
                    yield np.unique(runs[first : end - WORDS + 1])
                elif end > first:
                    yield mixed(np.sum(hashes[first:end] * _PLACES[: end - first], keepdims=True) + np.uint64(end - first))
                else:
                    yield np.zeros(0, dtype=np.uint64)
            at = upto
