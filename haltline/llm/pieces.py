"""Tokenizer results per distinct word, shared by all texts of a task.

A text is cut into units: a run of white space and the word behind it.  The
tokenizers here never join characters across such a cut, so a text's tokens
are those of its units, and each distinct unit is encoded once.
"""

from __future__ import annotations

import json

import numpy as np

from haltline.llm.words import SPACES, hash_spans, spans_of

# Units remembered at once; beyond it the table starts anew, which only costs time.
REMEMBERED = 1_500_000


def units(data: np.ndarray, offsets: np.ndarray, spaces: bytes = SPACES
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every unit, and the first unit of every row (n + 1 values).

    A unit begins where one of ``spaces`` follows another character.  There is
    no cut behind characters that may be white space beyond ASCII or stand for
    it (U+0080..U+00BF, U+1000..U+3FFF), as tokenizers can join those to a space.
    """
    table = np.zeros(256, dtype=bool)
    table[list(spaces)] = True
    space = table[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = space[1:] & ~space[:-1]
    cut[2:] &= ~((data[:-2] == 0xC2) & (data[1:-1] >= 0x80))
    if len(data) > 3:
        cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    starts, ends = spans_of(data, offsets, cut, np.ones(len(data), dtype=bool))
    return starts, ends, np.searchsorted(starts, offsets)


class UnitTable:
    """Token ids of units, looked up by hash.

    ``encode`` maps a text to an array of ids.  ``widths`` holds the bytes that
    each id stands for, which tells the ids of many units encoded at once apart.
    """

    def __init__(self, encode, widths: np.ndarray, remembered: int = REMEMBERED):
        self._encode, self._widths, self._remembered = encode, widths, remembered
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)
        self._from = np.zeros(0, dtype=np.int64)
        self._size = np.zeros(0, dtype=np.int32)
        self._pool, self._pool_size = np.zeros(1 << 16, dtype=np.uint32), 0

    def _encoded(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """For every unit the place of its first id and their number; then all ids."""
        raw = data.tobytes()
        wide = np.concatenate([[0], np.cumsum((data == 0xC2) | (data >= 0xE1) & (data <= 0xE3))])
        plain = (data[starts] == 32) & (data[ends - 1] > 32) & (wide[starts] == wide[ends])
        sizes, parts = np.zeros(len(starts), dtype=np.int32), []
        joined = np.flatnonzero(plain)
        for group in np.array_split(joined, len(joined) // 1000 + 1) if len(joined) else []:
            s, e = starts[group], ends[group]
            ids = self._encode(b"".join(raw[i:j] for i, j in zip(s.tolist(), e.tolist())).decode())
            upto = np.searchsorted(np.cumsum(self._widths[ids]), np.cumsum(e - s)) + 1
            sizes[group] = np.diff(upto, prepend=0)
            parts.append(ids)
        alone = np.flatnonzero(~plain)
        for i in alone.tolist():
            parts.append(self._encode(raw[starts[i]:ends[i]].decode()))
            sizes[i] = len(parts[-1])
        order = np.concatenate([joined, alone])
        begin = np.zeros(len(starts), dtype=np.int64)
        begin[order] = np.cumsum(sizes[order]) - sizes[order]
        return begin, sizes, np.concatenate(parts).astype(np.uint32)

    def _add(self, keys: np.ndarray, begin: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        while self._pool_size + len(ids) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._pool[self._pool_size:self._pool_size + len(ids)] = ids
        where = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, where, keys)
        self._from = np.insert(self._from, where, begin + self._pool_size)
        self._size = np.insert(self._size, where, sizes)
        self._pool_size += len(ids)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rows of the table that hold the given units, new ones added."""
        distinct, first, back = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) + len(distinct) > self._remembered:
            self._clear()
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            self._add(distinct[~known], *self._encoded(data, starts[new], ends[new]))
            at = np.searchsorted(self._keys, distinct)
        return at[back]

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self._size[rows]

    def ids(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the given rows, one after the other."""
        size = self._size[rows].astype(np.int64)
        shift = self._from[rows] - (np.cumsum(size) - size)
        return self._pool[np.repeat(shift, size) + np.arange(int(size.sum()))]


# The split pattern of byte-level BPE vocabularies: words, numbers and signs, each with a space before it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_bpe_units(tokenizer_json: bytes) -> UnitTable:
    """Units of a byte-level BPE ``tokenizer.json``.

    Ids equal those of the tokenizers library with its default handling of
    special strings.  tiktoken applies the same merges several times faster;
    it takes the vocabulary's ids as merge ranks, so they have to be in merge order.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = _printable_bytes()
    ranks = {bytes(to_byte[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    merges = ("".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"])
    order = [ranks[bytes(to_byte[c] for c in m)] for m in merges]
    if order != sorted(order):
        raise ValueError("the vocabulary's ids are not in merge order")
    coder = tiktoken.Encoding("units", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    widths = np.zeros(coder.max_token_value + 1, dtype=np.int64)
    for token, i in (ranks | {s.encode(): i for s, i in special.items()}).items():
        widths[i] = len(token)
    return UnitTable(lambda text: coder.encode_to_numpy(text, allowed_special="all"), widths)


def piece_widths(coder) -> np.ndarray:
    """Bytes of text that each id of a SentencePiece model stands for."""
    return np.array([1 if coder.is_byte(i) else len(coder.id_to_piece(i).replace("\u2581", " ").encode())
                     for i in range(coder.get_piece_size())])


def sentencepiece_units(model: bytes) -> UnitTable:
    """Units of a SentencePiece model that keeps white space.

    Texts that aren't empty have to be given with one more space in front, as
    the library adds it to a text; every unit then starts with a space.
    """
    import sentencepiece

    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    lone_space = [coder.piece_to_id("\u2581")]
    return UnitTable(lambda text: np.array(coder.encode(text[1:]) or lone_space, dtype=np.uint32), piece_widths(coder))
