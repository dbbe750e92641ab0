"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

Texts share most of their words, so each task encodes a piece of text once and
looks it up afterwards.  A piece ends before white space, and between an ASCII
letter and an ASCII mark other than the apostrophe.  Byte-level and word-end
BPE tokenizers never join bytes across these places, so the ids equal those of
the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.words import IS_SPACE, dictionary, ranges, text_bytes

CACHED_PIECES = 700_000
# White space beyond ASCII may join the white space after it: such texts stay whole.
WIDE_SPACE = "[\u0085   -     　]"
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
IS_MARK = np.zeros(256, bool)
IS_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "'<|>"]] = True


def _ends(data: np.ndarray, begins: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where the pieces end."""
    space = IS_SPACE[data]
    cut = np.ones(len(data), bool)
    cut[:-1] = (~space[:-1] & space[1:]) | (IS_LETTER[data[:-1]] & IS_MARK[data[1:]])
    for i in np.flatnonzero(whole):
        cut[begins[i]:begins[i + 1]] = False
    cut[begins[1:][begins[1:] > begins[:-1]] - 1] = True
    return np.flatnonzero(cut) + 1


class WordEncoder:
    """Encodes texts piece by piece."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.begins = np.zeros(CACHED_PIECES // 4, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        for i in range(0, len(pieces), 8192):
            part = pieces[i:i + 8192]
            found = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in part],
                                                                     add_special_tokens=False)]
            n, lengths = len(self.known), np.fromiter(map(len, found), np.int64, len(found))
            new = np.fromiter(chain.from_iterable(found), self.ids.dtype, int(lengths.sum()))
            used = int(self.begins[n])
            if used + len(new) > len(self.ids):
                self.ids = np.concatenate([self.ids[:used], np.zeros(used + len(new), self.ids.dtype)])
            if n + len(part) >= len(self.begins):
                self.begins = np.concatenate([self.begins[:n + 1], np.zeros(n + len(part), np.int64)])
            self.ids[used:used + len(new)] = new
            self.begins[n + 1:n + 1 + len(part)] = used + np.cumsum(lengths)
            self.known.update(zip(part, range(n, n + len(part))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one array, and where each text's ids begin (with the total)."""
        data, begins = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        whole = pc.match_substring_regex(texts.fill_null(""), WIDE_SPACE).to_numpy(zero_copy_only=False)
        ends = _ends(data, begins, whole)
        codes, pieces = dictionary(data, np.concatenate([[0], ends[:-1]]), ends)
        if len(self.known) > CACHED_PIECES:
            self._forget()
        self._learn([p for p in pieces if p not in self.known])
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[codes]
        lengths = self.begins[at + 1] - self.begins[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return (self.ids[ranges(self.begins[at], lengths)].astype(np.uint32),
                before[np.searchsorted(ends, begins, "right")])


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker: what it learned in one task serves the next."""
    return WordEncoder(path)


def forget_encoder() -> None:
    """Give back the memory that earlier tasks' encoders hold in a reused Python worker."""
    encoder.cache_clear()


def with_end(ids: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    begins_out = begins + np.arange(len(begins))
    out = np.full(len(ids) + len(begins) - 1, end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[begins_out[1:] - 1] = False
    out[keep] = ids
    return out, begins_out
