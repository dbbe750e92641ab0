"""Fill-in-the-middle rewriting: a text is cut in three, and its middle comes last.

Cuts fall between code points, but no text is decoded.  The UTF-8 bytes of many
texts are viewed as 64-bit words.  A few operations on whole words mark the
bytes that end a code point, and a running count of the marks finds the word
that holds the k-th one, and then its byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from lendlake.llm.words import text_bytes, text_slices

ONES = np.uint64(0x0101010101010101)
HIGHS = np.uint64(0x8080808080808080)
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = ("form", "n_units", "prefix_units", "middle_units")


class CodePoints:
    """Counts and finds the code points of UTF-8 bytes."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        inner = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & ONES  # bytes that continue a code point
        following = inner >> np.uint64(8)
        following[:-1] |= inner[1:] << np.uint64(56)
        self.ends = ~following & ONES
        self.ended = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.ends), out=self.ended[1:])

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many code points end before each byte."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        inside = self.ends[word] & ((np.uint64(1) << (byte << np.uint64(3))) - np.uint64(1))
        return self.ended[word] + np.bitwise_count(inside)

    def after(self, counts: np.ndarray) -> np.ndarray:
        """The place behind so many code points."""
        word = np.maximum(np.searchsorted(self.ended, counts) - 1, 0)
        rank = (counts - self.ended[word]).astype(np.uint64)
        # Byte j of the product counts the marks up to byte j; its high bit then tells whether they reach the rank.
        reached = np.bitwise_count(((self.ends[word] * ONES | HIGHS) - rank * ONES) & HIGHS)
        return np.where(counts > 0, 8 * word + 9 - reached, 0)


def rewrite(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1,
            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rewrite texts as ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or ``<S>suffix<P>prefix<M>middle`` (``spm``).

    Chances and cuts come from a hash of the seed and the id, so reruns agree and
    repeated rows are rewritten alike.  Texts stay as they are (``plain``) in the
    other cases, and where they are empty or hold one of the three marks; NULL
    texts become empty.  Returns the rows and columns of ``docs`` with the new
    text, and ``form``, ``n_units`` (code points), ``prefix_units`` and
    ``middle_units`` (NULL if plain), which replace columns of these names.
    """
    own = [c for c in docs.columns if c not in ADDED]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.struct(*own).alias("row"), F.col(text_column).alias("text"), *draws)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, begins = text_bytes(batch["text"])
            points = CodePoints(data)
            first = points.before(begins)
            n = np.diff(first)
            draw = [batch[f"draw{i}"].to_numpy() for i in range(4)]
            ends = np.sort([draw[0] % (n + 1), draw[1] % (n + 1)], 0)
            cuts = points.after(first[:-1] + ends)
            whole, texts, forms = data.tobytes(), [], []
            for i, (a, d) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                text = whole[a:d]
                if not text or draw[2][i] % 100 >= percent or b"<P>" in text or b"<S>" in text or b"<M>" in text:
                    forms.append("plain")
                else:
                    b, c = cuts[:, i]
                    prefix, middle, suffix = b"<P>" + whole[a:b], b"<M>" + whole[b:c], b"<S>" + whole[c:d]
                    suffix_first = draw[3][i] % 100 < suffix_first_percent
                    forms.append("spm" if suffix_first else "psm")
                    text = (suffix + prefix if suffix_first else prefix + suffix) + middle
                texts.append(text)
            plain = np.array([f == "plain" for f in forms], bool)
            fields = [pa.array(texts, pa.binary()).cast(pa.string()) if f.name == text_column else batch["row"].field(f.name)
                      for f in batch["row"].type]
            yield pa.RecordBatch.from_arrays(
                [*fields, pa.array(forms, pa.string()), pa.array(n), pa.array(ends[0], mask=plain),
                 pa.array(ends[1] - ends[0], mask=plain)], [*(f.name for f in batch["row"].type), *ADDED])

    out = StructType([docs.schema[c] for c in own]).add("form", StringType())
    for name in ADDED[1:]:
        out = out.add(name, LongType())
    return rows.mapInArrow(cut, out)


def restored(text: Column, form: Column) -> Column:
    """The text as it was before :func:`rewrite`."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
