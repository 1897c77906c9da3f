"""Segmentation of text into SentencePiece pieces in one pass over an Aho-Corasick automaton.

The automaton holds every piece. Reading a word once, it reports at each position all pieces that
end there (it follows its output links from the longest to the shortest), and each of them may
relax the best segmentation of the prefix it completes:

* ``unigram`` models keep the segmentation with the greatest sum of piece scores (Viterbi);
* ``bpe`` models rank segmentations by merge order instead of a sum. Exactly one segmentation of
  each prefix is what merging leaves; it extends a shorter prefix by a piece that merging keeps
  apart from the piece before it. So a piece relaxes a position if it is stable after the best
  segmentation's last piece, and the result equals the library's for every text.

No piece holds a word separator behind another character, so words are segmented on their own and
remembered.
"""

from __future__ import annotations

import ahocorasick
import sentencepiece

SPACE = "▁"
#: Characters that often follow a word directly.
ENDINGS = frozenset(".,;:!?")
#: Distinct words and piece pairs a task remembers before it starts afresh; bounds memory only.
REMEMBERED = 1_000_000
#: Longer words hardly ever come again and are not remembered.
LONGEST_REMEMBERED = 64


def read_model(path: str) -> bytes:
    """The model file's bytes (a few hundred kB), to be shipped with the tasks that need it."""
    with open(path, "rb") as f:
        return f.read()


class PieceModel:
    """The pieces of a SentencePiece model with identity normalisation and byte fallback."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], unknown_id: int = 0, merges: bool = True):
        self.pieces, self.byte_ids, self.unknown_id, self.merges = pieces, byte_ids, unknown_id, merges
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.unknown_score = min(self.scores.values(), default=0.0) - 10.0
        self.texts = {i: piece for piece, (i, _) in pieces.items()}
        self._spelling = {i: piece.encode("utf-8") for i, piece in self.texts.items()} | {i: bytes((b,)) for b, i in enumerate(byte_ids)}
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            self.automaton.add_word(piece, piece)
        if pieces:
            self.automaton.make_automaton()
        self._histories: dict[str, list] = {}
        self._stable: dict[tuple[str, str], bool] = {}
        self._ids: dict[str, list[int]] = {}

    @classmethod
    def load(cls, proto: bytes) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(proto)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models with identity normalisation and a leading separator are supported")
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces that join two words are not supported")
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls(pieces, byte_ids if model.is_byte(byte_ids[0]) else [], model.unk_id(), spec.trainer_spec.model_type == 2)

    def words(self, text: str) -> list[str]:
        """The text cut before each run of separators; each word starts with its separators."""
        if not text:
            return []
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return parts
        out, run = [], ""
        for part in parts[:-1]:
            if part:
                out.append(run + SPACE + part if run else part)
                run = ""
            else:
                run += SPACE
        return [*out, run + SPACE + parts[-1]]

    def prefixes(self, word: str) -> tuple[list[int], list[int]]:
        """For every prefix of ``word`` (separators included): where the last piece of its best
        segmentation starts, and how many ids that segmentation has."""
        size = len(word)
        starts, counts = [-1] * (size + 1), [0] * (size + 1)
        totals, last = [0.0] * (size + 1), [""] * (size + 1)
        starts[0], reached, merges, known, scores = 0, 0, self.merges, self._stable, self.scores
        for end, piece in self.automaton.iter(word) if self.pieces else ():
            end += 1
            if end > reached + 1:
                self._unknown(word, reached, end - 1, starts, counts, totals, last)
            reached = end
            start = end - len(piece)
            if merges:
                if starts[end] >= 0:
                    continue
                if start:
                    pair = (last[start], piece)
                    stable = known.get(pair)
                    if stable is None:
                        stable = self._is_stable(*pair)
                    if not stable:
                        continue
            else:
                total = totals[start] + scores[piece]
                if starts[end] >= 0 and total <= totals[end]:
                    continue
                totals[end] = total
            starts[end], counts[end], last[end] = start, counts[start] + 1, piece
        self._unknown(word, reached, size, starts, counts, totals, last)
        return starts, counts

    def _unknown(self, word, reached, upto, starts, counts, totals, last) -> None:
        """Characters that end no piece stand alone: their bytes, or the unknown id."""
        for at in range(reached, upto):
            char = word[at]
            starts[at + 1], last[at + 1] = at, char
            counts[at + 1] = counts[at] + (len(char.encode("utf-8")) if self.byte_ids else 1)
            totals[at + 1] = totals[at] + self.unknown_score

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """The merges that build ``piece`` from characters: score, first part and last part after
        each; the first entry is the state before any merge."""
        found = self._histories.get(piece)
        if found is None:
            parts = list(piece)
            found = [(0.0, parts[0], parts[-1])]
            while len(parts) > 1:
                best, at = max(((self.scores[x], -i) for i in range(len(parts) - 1) if (x := parts[i] + parts[i + 1]) in self.scores), default=(None, 0))
                if best is None:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
                found.append((best, parts[0], parts[-1]))
            self._histories[piece] = found = found if len(parts) == 1 else []
        return found

    def stable(self, left: str, right: str) -> bool:
        found = self._stable.get((left, right))
        return self._is_stable(left, right) if found is None else found

    def _is_stable(self, left: str, right: str) -> bool:
        """Whether merging the characters of ``left + right`` ends with exactly these two pieces."""
        a, b = self._history(left), self._history(right)
        stable, i, j = bool(a and b), 0, 0
        while stable:
            inner_a = a[i + 1][0] if i + 1 < len(a) else None
            inner_b = b[j + 1][0] if j + 1 < len(b) else None
            across = self.scores.get(a[i][2] + b[j][1])
            if across is not None and (inner_a is None or across > inner_a) and (inner_b is None or across >= inner_b):
                stable = False
            elif inner_a is None and inner_b is None:
                break
            elif inner_b is None or (inner_a is not None and inner_a >= inner_b):
                i += 1
            else:
                j += 1
        if len(self._stable) >= REMEMBERED:
            self._stable.clear()
        self._stable[left, right] = stable
        return stable

    def _spelled(self, full: str) -> list[int]:
        """Ids of a word whose separators are written out."""
        starts, _ = self.prefixes(full)
        found, end = [], len(full)
        while end:
            start = starts[end]
            piece = full[start:end]
            if piece in self.pieces:
                found.append(self.pieces[piece][0])
            elif self.byte_ids:
                found.extend(self.byte_ids[b] for b in reversed(piece.encode("utf-8")))
            else:
                found.append(self.unknown_id)
            end = start
        found.reverse()
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of one of ``words``. A last character that merging keeps apart from the piece
        before it extends the remembered shorter word."""
        found = self._ids.get(word)
        if found is None:
            last = word[-1:]
            if len(word) > 1 and last in ENDINGS and word[-2] not in ENDINGS and last in self.pieces and self.merges:
                shorter = self.encode_word(word[:-1])
                before = self.texts.get(shorter[-1])
                if before is not None and self.stable(before, last):
                    found = [*shorter, self.pieces[last][0]]
            if found is None:
                found = self._spelled(word if word.startswith(SPACE) else SPACE + word)
            if len(word) > LONGEST_REMEMBERED:
                return found
            if len(self._ids) >= REMEMBERED:
                self._ids.clear()
            self._ids[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        return [i for word in self.words(text) for i in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; without unknown ids, ``decode(encode(text))`` is ``text`` with any
        separator characters in it as spaces."""
        known, gap = self._spelling.get, " ⁇ ".encode()
        text = b"".join([known(i, gap) for i in ids]).decode("utf-8", errors="replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text
