"""Language of texts by a linear-chain conditional random field over their words.

Every word gets a score for each language from its character n-grams, its
affixes (n-grams that hold an edge of the word) and its place in a lexicon of
frequent words.  Learned transitions between neighbours let the model follow a
text that switches languages.  Forward-backward gives every word its
probability for each language, and a text has the language with the largest
share of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from lendlake.llm.tokens import forget_encoder
from lendlake.llm.words import SLICE_BYTES, text_slices, words_of

UNDETERMINED = "und"
TABLE_BITS = 17
CHAIN = 128
ORDERS = (2, 3, 4)
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every word between edge marks, and where each word's begin."""
    data = np.frombuffer(b"\x02" + b"\x03\x02".join(w.decode().lower().encode() for w in words) + b"\x03", np.uint8)
    data = data.astype(np.uint64)
    begins, ends = np.flatnonzero(data == 2), np.flatnonzero(data == 3) + 1
    columns = []
    for order in ORDERS:
        gram = np.full(len(data), order, np.uint64)
        for i in range(order):
            gram[:len(data) - i] = gram[:len(data) - i] * np.uint64(257) + data[i:]
        bucket = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
        # An n-gram that runs past the word's end is no feature: slot 0 stays empty.
        over = np.arange(len(data)) + order > np.repeat(ends, ends - begins)
        columns.append(np.where(over, 0, np.maximum(bucket, 1)))
    return np.stack(columns, 1).astype(np.int32), begins


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[bytes, int]
    grams: np.ndarray
    listed: np.ndarray
    moves: np.ndarray

    def scores(self, words: list[bytes]) -> np.ndarray:
        """A score of every word for every language."""
        if not words:
            return np.zeros((0, len(self.languages)), np.float32)
        features, begins = _features(words)
        sums = np.add.reduceat(self.grams[features].sum(1), begins, axis=0)
        return sums + self.listed[[self.lexicon.get(w.lower(), 0) for w in words]]

    def marginals(self, emissions: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of every word's language by forward-backward, and expected moves between languages.

        ``emissions`` has the shape (chains, words, languages); ``inside`` marks real words.
        """
        local = np.exp(emissions - emissions.max(2, keepdims=True))
        moves = np.exp(self.moves - self.moves.max())
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, local.shape[1]):
            step = forward[:, t - 1] @ moves * local[:, t]
            forward[:, t] = step / step.sum(1, keepdims=True)
        expected = np.zeros_like(moves)
        for t in range(local.shape[1] - 2, -1, -1):
            ahead = np.where(inside[:, t + 1, None], local[:, t + 1] * backward[:, t + 1], 1)
            step = ahead @ moves.T
            backward[:, t] = np.where(inside[:, t + 1, None], step / step.sum(1, keepdims=True), 1)
            pairs = forward[:, t, :, None] * moves * ahead[:, None, :]
            expected += ((pairs / pairs.sum((1, 2), keepdims=True))[inside[:, t + 1]]).sum(0)
        both = forward * backward
        return both / both.sum(2, keepdims=True), expected

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and share of the words' probability for every text."""
        found = words_of(texts)
        emissions = self.scores(found.distinct)
        lettered = np.array([LETTERS[np.frombuffer(w, np.uint8)].any() or any(map(str.isalpha, w.decode()))
                             for w in found.distinct], bool)
        sizes = np.diff(found.begins)
        chains = -(-sizes // CHAIN)
        owner = np.repeat(np.arange(len(sizes)), chains)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
        sums = np.zeros((len(sizes), len(self.languages)))
        for i in range(0, len(owner), 4096):
            texts_at, at = owner[i:i + 4096], nth[i:i + 4096, None] * CHAIN + np.arange(CHAIN)
            inside = at < sizes[texts_at, None]
            codes = found.codes[np.where(inside, found.begins[texts_at, None] + at, 0)]
            chances, _ = self.marginals(emissions[codes], inside)
            np.add.at(sums, texts_at, (chances * (inside & lettered[codes])[:, :, None]).sum(1))
        total = sums.sum(1)
        best = sums.argmax(1)
        share = np.where(total > 0, sums[np.arange(len(sums)), best] / np.maximum(total, 1e-9), 0.0)
        return [self.languages[b] if t > 0 else UNDETERMINED for b, t in zip(best, total)], np.clip(share, 0, 1)


def _chains(texts: list[bytes], labels: np.ndarray, chains: int, rng: np.random.Generator):
    """Word chains put together from runs of several texts, so that languages switch within them."""
    split = [t.split() for t in texts]
    words, truth = [], []
    for _ in range(chains):
        row, label = [], []
        while len(row) < 64:
            i = int(rng.integers(len(split)))
            run = int(rng.integers(8, 40))
            start = int(rng.integers(max(1, len(split[i]) - run)))
            row += split[i][start:start + run]
            label += [labels[i]] * len(split[i][start:start + run])
        words.append(row[:64])
        truth.append(label[:64])
    return words, np.array(truth)


def fit(docs: DataFrame, per_language: int = 400, chains: int = 4000, epochs: int = 6, lexicon_words: int = 3000,
        seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
        language_column: str = "lang") -> LanguageModel:
    """Learn from texts with a known language.

    The training sample is bounded: the ``per_language`` texts of every language
    with the least hashes of their ids.  Rows without text or language are
    left out.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.col(language_column).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "id"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    drawn = rows.select("language", "draw").withColumn("place", place).where(F.col("place") <= per_language)
    chosen = rows.join(F.broadcast(drawn.select("language", "draw").distinct()), ["language", "draw"])
    languages = sorted(r[0] for r in drawn.select("language").distinct().collect())
    sample = chosen.select("language", "text").limit(per_language * max(1, len(languages))).collect()
    sample = [(r[0], r[1].encode()) for r in sample if r[1].split()]
    sample.sort()
    n = max(1, len(languages))
    model = LanguageModel(languages or [UNDETERMINED], {}, np.zeros((1 << TABLE_BITS, n), np.float32),
                          np.zeros((1, n), np.float32), np.zeros((n, n), np.float32))
    if not sample:
        return model
    texts, labels = [t for _, t in sample], np.array([languages.index(k) for k, _ in sample])
    seen = Counter(w for t in texts for w in set(t.lower().split()))
    listed = sorted((-c, w) for w, c in seen.items() if c > 2)[:lexicon_words]
    model.lexicon = {w: i + 1 for i, (_, w) in enumerate(listed)}
    model.listed = np.zeros((len(listed) + 1, n), np.float32)
    rng = np.random.default_rng(seed)
    words, truth = _chains(texts, labels, chains, rng)
    squares = [np.full_like(w, 1e-2) for w in (model.grams, model.listed, model.moves)]
    for _ in range(epochs):
        order = rng.permutation(chains)
        for part in np.array_split(order, max(1, chains // 200)):
            distinct = sorted({w for i in part for w in words[i]})
            code = {w: i for i, w in enumerate(distinct)}
            codes = np.array([[code[w] for w in words[i]] for i in part])
            chances, moved = model.marginals(model.scores(distinct)[codes], np.ones(codes.shape, bool))
            gradient = -chances
            np.put_along_axis(gradient, truth[part][:, :, None],
                              np.take_along_axis(gradient, truth[part][:, :, None], 2) + 1, 2)
            by_word = np.zeros((len(distinct), n), np.float32)
            np.add.at(by_word, codes, gradient)
            features, begins = _features(distinct)
            spread = np.repeat(by_word, np.diff(np.append(begins, len(features))), axis=0)
            grams = np.zeros_like(model.grams)
            for column in features.T:
                np.add.at(grams, column, spread)
            grams[0] = 0
            lexical = np.zeros_like(model.listed)
            np.add.at(lexical, [model.lexicon.get(w.lower(), 0) for w in distinct], by_word)
            lexical[0] = 0
            moves = -moved.astype(np.float32)
            np.add.at(moves, (truth[part][:, :-1], truth[part][:, 1:]), 1)
            for weights, slope, square in zip((model.grams, model.listed, model.moves), (grams, lexical, moves), squares):
                slope -= 1e-2 * weights
                square += slope * slope
                weights += 0.2 * slope / np.sqrt(square)
    return model


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text",
             slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; ``und`` and 0 where the text is NULL or has no letter.

    A model that had nothing to learn from answers ``und`` and 1 for every text with a
    letter.  Tasks hold about ``slice_bytes`` of text at a time.  Repeated rows get the same answer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        for batch in text_slices(batches, text_column, slice_bytes):
            names, shares = shared.value.identify(batch[text_column])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(shares)],
                                             [*batch.schema.names, "lang_pred", "score"])

    out = StructType([docs.schema[c] for c in own]).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.select(*own).mapInArrow(predicted, out)
