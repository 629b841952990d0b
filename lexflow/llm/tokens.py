"""Token ids of whole text columns by a byte-level BPE tokenizer, encoding each distinct word once.

Such a tokenizer never joins a space with the character before it, nor a letter a-z with punctuation
after it, nor a lone line end with what follows. Texts are cut at these places; pieces that a worker has met before take their ids from a
table of bounded size, and only new ones go through the tokenizer. Texts that contain one of the tokenizer's
added tokens, such as an end mark, are encoded whole. The ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import SPACE, span_hashes, text_chunks

#: White space other than the six characters that the cuts know; texts that hold any are encoded whole.
OTHER_SPACE = "[\u0085   -     　\x1c-\x1f]"
#: A worker forgets its known pieces when it has so many (about 50 MB).
MAX_KNOWN = 1_000_000

_values = np.random.default_rng(77).integers(1, 1 << 63, 256, dtype=np.uint64)
_letter = np.zeros(256, bool)
_letter[65:91] = _letter[97:123] = True
_mark = np.zeros(256, bool)
_mark[[ord(c) for c in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~']] = True
_encoders: dict[int, "TextEncoder"] = {}


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer file as text; by default the English byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes Arrow columns of text to arrays of token ids."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([OTHER_SPACE, *map(re.escape, added)])
        self.forget()

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> "TextEncoder":
        """One encoder for all tasks of a Python worker, with what it has learnt."""
        key = hash(tokenizer_json)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = cls(tokenizer_json)
        return _encoders[key]

    def forget(self) -> None:
        # An open hash table: the piece at a slot has its ids at first .. first + count.
        self.known, self.keys = 0, np.zeros(1 << 21, np.uint64)
        self.first, self.count = np.zeros(1 << 21, np.int32), np.zeros(1 << 21, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free slot where it would go."""
        slots = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        todo = np.arange(len(keys))
        while len(todo):
            there = self.keys[slots[todo]]
            todo = todo[(there != keys[todo]) & (there != 0)]
            slots[todo] = (slots[todo] + 1) % len(self.keys)
        return slots

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        got = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
        count = np.fromiter(map(len, got), np.int32, len(got))
        ids = np.fromiter(chain.from_iterable(got), np.uint32, int(count.sum()))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.ids[self.used:self.used + len(ids)] = ids
        first = self.used + np.cumsum(count) - count
        self.used, self.known = self.used + len(ids), self.known + len(keys)
        todo = np.arange(len(keys))
        while len(todo):  # of keys that want the same free slot, one gets it and the others look on
            slots = self._slots(keys[todo])
            self.keys[slots] = keys[todo]
            won = self.keys[slots] == keys[todo]
            self.first[slots[won]], self.count[slots[won]] = first[todo[won]], count[todo[won]]
            todo = todo[~won]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers; none for null and empty texts."""
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = np.flatnonzero(pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False))
        whole = dict(zip(odd.tolist(), self._whole(texts.take(pa.array(odd)).to_pylist()))) if len(odd) else {}
        for row, raw, offsets in text_chunks(texts):
            space = np.zeros(len(raw) + 1, bool)
            space[:-1] = SPACE[raw]
            cut = np.zeros(len(raw) + 1, bool)
            cut[1:-1] = (space[1:-1] & ~space[:-2]) | (_mark[raw[1:]] & _letter[raw[:-1]]) \
                | (~space[1:-1] & space[:-2] & (raw[:-1] != 32) & ~np.concatenate([[True], space[:-3]]))
            cut[offsets] = True
            edges = np.flatnonzero(cut)
            starts, ends = edges[:-1], edges[1:]
            keys = span_hashes(raw, starts, ends, _values) | np.uint64(1)
            slots = self._slots(keys)
            new = np.flatnonzero(self.keys[slots] == 0)
            if len(new):
                if self.known + len(new) > MAX_KNOWN:
                    self.forget()
                    new = np.arange(len(keys))
                fresh, where = np.unique(keys[new], return_index=True)
                data = raw.tobytes()
                self._learn(fresh, [data[starts[i]:ends[i]] for i in new[where].tolist()])
                slots = self._slots(keys)
            count = self.count[slots].astype(np.int64)
            stop = np.cumsum(count)
            ids = self.ids[np.repeat(self.first[slots] - stop + count, count) + np.arange(stop[-1] if len(stop) else 0)]
            bounds = np.concatenate([[0], stop])[np.searchsorted(starts, offsets)].tolist()
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                yield whole[row + i] if row + i in whole else ids[a:b]
