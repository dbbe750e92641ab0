"""Words of whole texts as numpy and Arrow arrays, one slice of a table partition at a time.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 8 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text begins (with the total at the end)."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    begins = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[begins[0]:begins[-1]], begins - begins[0]


def spans(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each text (with the total)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = begins[:-1][begins[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside[:-1] & ~inside[1:]
    cut = edges[edges > 0] - 1
    last[cut] = inside[cut]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, begins)


def dictionary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """A code for each span of bytes, and the distinct byte strings in code order."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    if len(starts) and (ends[:-1] == starts[1:]).all():
        packed = data[starts[0]:ends[-1]]
    else:
        keep = np.zeros(len(data) + 1, np.int8)
        keep[starts] += 1
        np.subtract.at(keep, ends, 1)
        packed = data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(packed))])
    coded = values.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all bits (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


@dataclass
class Words:
    """Coded words of some texts: ``codes[begins[i]:begins[i + 1]]`` are those of text i."""

    codes: np.ndarray
    begins: np.ndarray
    distinct: list[bytes]
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words_of(texts: pa.Array) -> Words:
    data, text_begins = text_bytes(texts)
    starts, ends, begins = spans(data, text_begins)
    codes, distinct = dictionary(data, starts, ends)
    return Words(codes, begins, distinct, data, starts, ends)
