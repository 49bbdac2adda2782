"""How SentencePiece ids go on across the places where a text is cut.

A cut can fall into a piece.  Its state is the last piece that starts before it: where that starts and ends,
counted from the cut.  A chunk's transfer matrix holds, for a state at its first cut and one at its last, the
best sum of scores that leads from one to the other.  Such matrices multiply with maximum in place of sum and
sum in place of product.  That is associative, so each is made without knowing the chunks before it.

For a unigram model the scores are those of its pieces.  A BPE model has no scores to add up: pieces follow
each other if merging their joined text gives them back, and a text has just one row of pieces in which all
neighbours do.  So its sums are 0 where encoding the text between two states gives both of them, and there is no way elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from haltline.llm.pieces import UnitTable, piece_widths

State = tuple[int, int]
EDGE = (0, 0)  # at both ends of a text
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNIGRAM, _BPE = 1, 2
_SPACES = " ▁"  # the model takes both for a space


class PieceModel:
    """A SentencePiece model with byte pieces for unknown characters, applied to text without a space put in front.

    Its pieces may have spaces at their start alone, as is usual.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        spec = ModelProto.FromString(model)
        self._unigram = spec.trainer_spec.model_type == _UNIGRAM
        kinds = {p.type for p in spec.pieces}
        if spec.trainer_spec.model_type not in (_UNIGRAM, _BPE) or _BYTE not in kinds or _USER_DEFINED in kinds:
            raise ValueError("not a unigram or BPE model of normal and byte pieces")
        spec.normalizer_spec.add_dummy_prefix = False
        self._coder = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self._pieces = {p.piece for p in spec.pieces if p.type == _NORMAL}
        self.reach = max(map(len, self._pieces), default=1)
        if any("▁" in p.lstrip("▁") for p in self._pieces):
            raise ValueError("a piece reaches from a word into the space behind it")
        # An unknown character costs 10 more than the rarest piece, whatever the number of its bytes.
        unknown = min((p.score for p in spec.pieces if p.type == _NORMAL), default=0.0) - 10
        self._scores = np.array([p.score if p.type == _NORMAL else unknown for p in spec.pieces])
        self._later_bytes = {i for i, p in enumerate(spec.pieces) if p.type == _BYTE and 0x80 <= int(p.piece[1:-1], 16) < 0xC0}

    def units(self) -> UnitTable:
        return UnitTable(lambda text: np.array(self._coder.encode(text), dtype=np.uint32), piece_widths(self._coder))

    def _states(self, text: str, cut: int) -> list[State]:
        """Places of all pieces that may be the last to start before the cut."""
        return [(start, end) for start in range(max(0, cut - self.reach), cut)
                for end in range(cut, min(len(text), start + self.reach) + 1)
                if end - start == 1 or text[start:end].replace(" ", "▁") in self._pieces]

    def _sum(self, text: str) -> float:
        return float(sum(self._scores[i] for i in self._coder.encode(text) if i not in self._later_bytes))

    def _value(self, text: str, into: State, out: State) -> float | None:
        """Best sum from the end of one piece to the end of another, or None if no row of pieces has both."""
        if self._unigram:
            return self._sum(text[into[1]:out[0]]) + self._sum(text[out[0]:out[1]])
        ids, first, last = (self._coder.encode(text[i:j]) for i, j in ((into[0], out[1]), into, out))
        return 0.0 if ids[:len(first)] == first and ids[len(ids) - len(last):] == last else None

    def _word_start(self, text: str, places: Iterable[int]) -> int | None:
        """The first of the places where a space follows another character: no piece reaches across it."""
        return next((i for i in places if text[i] in _SPACES and text[i - 1] not in _SPACES), None)

    def transfer(self, before: str, chunk: str, after: str) -> list[tuple[State, State, float]]:
        """The entries of a chunk's matrix: state at its start, state at its end and value.

        ``before`` and ``after`` are the ``reach`` characters around the chunk, which has at least twice as many;
        they are empty at the ends of the text.  Values leave out what all entries of the chunk share.
        """
        text, begin, end = before + chunk + after, len(before), len(before) + len(chunk)
        into = self._states(text, begin) if before else [(begin, begin)]
        out = self._states(text, end) if after else [(end, end)]
        free = range(max(e for _, e in into) + 1, min(s for s, _ in out))
        first = self._word_start(text, free)
        if first is None:
            found = ((i, o, self._value(text, i, o)) for i in into for o in out)
        else:  # all ways meet there, so that both sides can be judged alone
            last = self._word_start(text, reversed(free))
            left = [(i, self._value(text, i, (first, first))) for i in into]
            right = [(o, self._value(text, (last, last), o)) for o in out]
            found = ((i, o, None if a is None or b is None else a + b) for i, a in left for o, b in right)
        return [((i[0] - begin, i[1] - begin), (o[0] - end, o[1] - end), value) for i, o, value in found if value is not None]


def best_states(matrices: Iterable[list[tuple[State, State, float]]]) -> list[State]:
    """The state at every cut of a text, its two ends included, on the way with the greatest sum."""
    best, came_from = {EDGE: 0.0}, []
    for matrix in matrices:
        reached: dict[State, tuple[float, State]] = {}
        for into, out, value in matrix:
            if into in best and (out not in reached or best[into] + value > reached[out][0]):
                reached[out] = best[into] + value, into
        best = {out: total for out, (total, _) in reached.items()}
        came_from.append({out: into for out, (_, into) in reached.items()})
    states = [EDGE]
    for step in reversed(came_from):
        states.append(step[states[-1]])
    return states[::-1]
