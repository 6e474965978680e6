"""Token ids of whole texts, with every repeated stretch of text tokenised once.

Texts are cut where a tokenizer never joins anything: around white space, and
between a letter and the full stop or comma after it.  The pieces repeat a lot, so their ids are kept for as long as the
Python worker lives, in flat arrays of fixed size.  New pieces are tokenised
thousands at a time, as one text with a special token between them.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from salesflow.llm.words import bounds, keys_between, text_bytes

KEPT_PIECES = 1 << 21
KEPT_IDS = 1 << 24
PIECES_AT_ONCE = 4096

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# First bytes of characters that may be white space outside ASCII.
_MAYBE_SPACE = _SPACE.copy()
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_PRINTED = ~_SPACE
_PRINTED[0x80:] = False
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _stops(data: np.ndarray) -> np.ndarray:
    """Places of full stops and commas right after an ASCII letter."""
    at = np.flatnonzero((data == 0x2E) | (data == 0x2C))
    return at[_LETTER[data[np.maximum(at - 1, 0)]]]


def words_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, for tokenizers that drop white space."""
    return bounds(data, np.concatenate((offsets, _stops(data))), _SPACE)


def words_with_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with the space before them, for tokenizers that keep every byte.

    A text is cut before a space that has something other than white space on
    either side; no token reaches across such a place.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    space = np.flatnonzero(data == 0x20)
    before, after = data[np.maximum(space - 1, 0)], data[np.minimum(space + 1, len(data) - 1)]
    cut[space[_PRINTED[before] | ~_MAYBE_SPACE[after]]] = True
    cut[_stops(data)] = True
    cut[offsets] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


class TextEncoder:
    """Ids of texts under a tokenizer given as the text of its JSON file."""

    _last: tuple[str, TextEncoder] | None = None

    @classmethod
    def get(cls, tokenizer_json: str) -> TextEncoder:
        """The worker's encoder for this tokenizer, with what it has seen so far."""
        if cls._last is None or cls._last[0] != tokenizer_json:
            cls._last = tokenizer_json, cls(tokenizer_json)
        return cls._last[1]

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark_id = min(special, default=None)
        self.mark = self.tokenizer.id_to_token(self.mark_id) if special else None
        keeps_space = len(self.tokenizer.encode("a b", add_special_tokens=False).ids) != len(
            self.tokenizer.encode("a  b", add_special_tokens=False).ids
        )
        self.pieces = words_with_space if keeps_space else words_only
        self.key = np.zeros(KEPT_PIECES, dtype=np.uint64)
        self.begin = np.zeros(KEPT_PIECES, dtype=np.int64)
        self.size = np.zeros(KEPT_PIECES, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0

    def _tokenised(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of each."""
        if self.mark is not None:
            joined = self.tokenizer.encode_batch_fast([self.mark.join(pieces)], add_special_tokens=False)
            ids = np.array(joined[0].ids, dtype=np.uint32)
            marks = np.flatnonzero(ids == self.mark_id)
            if len(marks) == len(pieces) - 1:
                return np.delete(ids, marks), np.diff(np.concatenate(([-1], marks, [len(ids)]))) - 1
        # No special token, or a piece holds it itself.
        each = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], dtype=np.uint32), np.array([len(ids) for ids in each])

    def _keep(self, ids: np.ndarray) -> int:
        """Appends ids to the kept ones; returns where they begin."""
        begin, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)))
        self.ids[begin : self.used] = ids
        return begin

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (and the last ends)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if self.used > KEPT_IDS:
            self.key[:], self.ids, self.used = 0, np.zeros(1 << 16, dtype=np.uint32), 0
        start, end = self.pieces(data, offsets)
        key = keys_between(data, start, end, fold=False)
        slot = (key % np.uint64(KEPT_PIECES)).astype(np.int64)
        begin, size = self.begin[slot], self.size[slot].astype(np.int64)
        missing = np.flatnonzero(self.key[slot] != key)
        if len(missing):
            _, first, at = np.unique(key[missing], return_index=True, return_inverse=True)
            first = missing[first]
            begins, sizes = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
            for i in range(0, len(first), PIECES_AT_ONCE):
                part = first[i : i + PIECES_AT_ONCE]
                raw = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start[part], end[part], strict=True)]
                ids, counts = self._tokenised(raw)
                begins[i : i + len(part)] = self._keep(ids) + np.cumsum(counts) - counts
                sizes[i : i + len(part)] = counts
            begin[missing], size[missing] = begins[at], sizes[at]
            # Of pieces that share a slot, one is kept; its three entries stay together.
            slots, chosen = np.unique(slot[first], return_index=True)
            self.key[slots] = key[first[chosen]]
            self.begin[slots], self.size[slots] = begins[chosen], sizes[chosen]
        ends = np.concatenate(([0], np.cumsum(size)))
        places = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)
        return self.ids[places], ends[np.searchsorted(start, offsets)]
