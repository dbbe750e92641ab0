"""A Brown class model: words have classes, and a class follows a class.

A text's probability is the product of ``P(class | class before)`` and
``P(word | class)``.  Exchange clustering gives all words their classes: each
word moves to the class that raises the likelihood of all neighbouring classes
most.  It starts with the most frequent words, whose pairs fit one table.  All
other words then take part in rounds of moves, each task with a share of the
words and the same table of class pairs.  The number of classes grows with the
cube root of the vocabulary.

Vocabularies grow with the corpus, so no task holds one whole.  Texts are stored
as codes of their batch's distinct words, and each batch asks the tasks that own
a share of all word keys for counts and classes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from lendlake.llm.stored import schema, stored
from lendlake.llm.words import dictionary, hashes, spans, text_bytes, text_slices

CLASSES = 16  # at least
FREQUENT = 1000
ROUNDS = 2
DISCOUNT = 0.5
BATCH_BYTES = 4 << 20
BUCKET_WORDS = 1 << 18
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def exchange(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """Classes of words by their neighbours: ``bigrams[i, j]`` counts word j after word i.

    The last row and column stand for all other words, a class of their own.
    """
    words = len(bigrams) - 1
    own = np.append(np.arange(words) % classes, classes)
    member = np.eye(classes + 1)[own]
    joint = member.T @ bigrams @ member
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(rounds):
        moved = 0
        for w in range(words):
            after, before, twice = bigrams[w] @ member, member.T @ bigrams[:, w], bigrams[w, w]
            c = own[w]
            after[c] -= twice
            before[c] -= twice
            joint[c] -= after
            joint[:, c] -= before
            joint[c, c] -= twice
            # Neighbours keep their pairs with the word, wherever it goes.
            row, column, diagonal = joint.sum(1) + before, joint.sum(0) + after, np.diag(joint)
            gain = (f(joint + after) - f(joint)).sum(1) + (f(joint.T + before) - f(joint.T)).sum(1)
            gain += f(diagonal + after + before + twice) - f(diagonal + after) - f(diagonal + before) + f(diagonal)
            gain -= f(row + after.sum() + twice) - f(row) + f(column + before.sum() + twice) - f(column)
            best = int(gain[:classes].argmax())
            moved += best != c
            member[w, c], own[w] = 0, best
            member[w, best] = 1
            joint[best] += after
            joint[:, best] += before
            joint[best, best] += twice
        if moved <= words // 200:
            break
    return own[:-1]


def best_classes(joint: np.ndarray, words: int, word: np.ndarray, slot: np.ndarray, n: np.ndarray,
                 own: np.ndarray) -> np.ndarray:
    """The class of each word that makes the neighbouring classes likeliest, while all other words stay.

    ``joint[i, j]`` counts class j after class i; its last row and column stand for words without a class.
    ``word`` (ascending), ``slot`` and ``n`` count neighbours: slot k is class k after the word, slot
    ``len(joint) + k`` class k before it.  ``own`` has the words' present classes, or ``len(joint) - 1``.
    """
    side = len(joint)
    f = lambda x: x * np.log(np.maximum(x, 1))
    # One row for each slot, and two for all words after and before: what each class has there.
    table = np.concatenate([joint.T, joint, [joint.sum(1), joint.sum(0)]])[:, :-1].astype(float)
    sums = [np.bincount(word, n * (slot // side == i), words).astype(np.int64) for i in (0, 1)]
    sign = np.append(np.ones(2 * side), [-1, -1])
    word = np.concatenate([word, np.arange(words), np.arange(words)])
    slot = np.concatenate([slot, np.full(words, 2 * side), np.full(words, 2 * side + 1)])
    n = np.concatenate([n.astype(np.int64), *sums])
    order = np.argsort(word, kind="stable")
    word, slot, n = word[order], slot[order], n[order]
    begins = np.searchsorted(word, np.arange(words + 1))
    used = table[-2:].any(0)
    best = np.zeros(words, np.int64)
    start = 0
    while start < words and used.any():
        stop = max(start + 1, int(np.searchsorted(begins, begins[start] + (1 << 21) // side, "right")) - 1)
        part = slice(begins[start], begins[stop])
        # Most words are rare, so few pairs of slot and count are different.
        kinds, same = np.unique(n[part] * len(table) + slot[part], return_inverse=True)
        there, more = table[kinds % len(table)], (kinds // len(table))[:, None]
        gain = ((f(there + more) - f(there)) * sign[kinds % len(table), None])[same]
        at = np.flatnonzero(own[word[part]] < side - 1)
        mine = own[word[part]][at]
        with_it = table[slot[part][at], mine]
        gain[at, mine] = (f(with_it) - f(np.maximum(with_it - n[part][at], 0))) * sign[slot[part][at]]
        gain = np.add.reduceat(gain, begins[start:stop] - begins[start])
        best[start:stop] = np.where(used, gain, -np.inf).argmax(1)
        start = stop
    return best


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _read(row: dict, name: str, kind) -> np.ndarray:
    return np.frombuffer(zlib.decompress(row[name]), kind)


def _encoded(docs: DataFrame) -> DataFrame:
    """Batches of texts as codes of their distinct words; an end follows each text, as the empty word."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(text_slices(batches, max_bytes=BATCH_BYTES)):
            data, begins = text_bytes(batch["text"])
            data = LOWER[data]
            starts, ends, before = spans(data, begins)
            codes, distinct = dictionary(data, starts, ends)
            codes = np.insert(codes, before[1:], len(distinct))
            sizes = np.diff(before) + 1
            learned = np.repeat(batch["learned"].to_numpy(zero_copy_only=False), sizes)
            counts = np.bincount(codes[learned], minlength=len(distinct) + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch["id"]], pa.list_(batch["id"].type)),
                pa.array([part | block]), pa.array([batch["learned"]], pa.list_(pa.bool_())),
                pa.array([sizes.astype(np.int32)]), pa.array([len(distinct) + 1]),
                pa.array([_packed(codes.astype(np.int32))]), pa.array([_packed(hashes([*distinct, b""]))]),
                pa.array([_packed(counts.astype(np.int32))])],
                ["ids", "batch", "learned", "sizes", "n_keys", "codes", "keys", "counts"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by batch once, so that joins with the answers to a batch move the answers only.
    return docs.mapInArrow(encoded, schema(
        "batch long, learned array<boolean>, sizes array<int>, n_keys long, codes binary, keys binary, counts binary",
        ids=ArrayType(docs.schema["id"].dataType))).repartition(parts, "batch").persist(StorageLevel.DISK_ONLY)


@dataclass
class _Frequent:
    """The words clustered first: keys in ascending order and their classes, of ``n_classes``."""

    keys: np.ndarray
    classes: np.ndarray
    n_classes: int = CLASSES

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or the number of frequent words where it is none."""
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        return np.where(known, at, len(self.keys))

    def kinds(self, keys: np.ndarray) -> np.ndarray:
        """Class of each key, or ``n_classes`` where it is not frequent."""
        return np.append(self.classes, self.n_classes)[self.places(keys)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time: each holds the texts of a whole batch."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Codes, and the places of those learned from whose follower is in the same text."""
    codes, sizes = _read(row, "codes", np.int32), np.array(row["sizes"])
    inner = np.repeat(np.array(row["learned"], bool), sizes)
    inner[np.cumsum(sizes) - 1] = False
    return codes, np.flatnonzero(inner)


def _pair_counts(rows: DataFrame, side: int, kinds) -> np.ndarray:
    """How often each kind of word follows each, in all texts learned from; ``kinds(row)`` has those of a batch's words."""
    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(side * side, np.int64)
        for row in _rows(batches):
            codes, inner = _pairs(row)
            line = kinds(row)[codes].astype(np.int64)
            sums += np.bincount(line[inner] * side + line[inner + 1], minlength=side * side)
        keys = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums[keys])], ["pair", "n"])

    pairs = rows.mapInArrow(followed, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    joint = np.zeros(side * side)  # at most as many rows
    joint[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return joint.reshape(side, side)


def _cluster(texts: DataFrame) -> _Frequent:
    """Choose the frequent words and cluster them by counts of their pairs in all texts learned from."""
    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, counts = _read(row, "keys", np.int64), _read(row, "counts", np.int32)
            used = counts > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[used]), pa.array(counts[used].astype(np.int64))], ["key", "n"])

    words = texts.select("keys", "counts").mapInArrow(common, "key long, n long")
    distinct = words.agg(F.approx_count_distinct("key", 0.02)).first()[0]
    top = words.groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(FREQUENT).collect()
    found = _Frequent(np.sort(np.array([r[0] for r in top], np.int64).view(np.uint64)), np.zeros(0, np.int64),
                      max(CLASSES, round(distinct ** (1 / 3))))
    bigrams = _pair_counts(texts.select("learned", "sizes", "codes", "keys"), len(found.keys) + 1,
                           lambda row: found.places(_read(row, "keys", np.uint64)))
    found.classes = exchange(bigrams, found.n_classes)
    return found


def _buckets(texts: DataFrame) -> int:
    """Number of shares of all word keys, so that a task can hold what is asked about its share."""
    asked = texts.agg(F.sum("n_keys")).first()[0] or 0
    return max(64, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), asked // BUCKET_WORDS)


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key, and the order by bucket."""
    own = ((keys >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    return own, np.argsort(own, kind="stable")


def _answered(row: dict, name: str, kind, buckets: int) -> np.ndarray:
    """What the owners of a batch's words say about each."""
    _, order = _by_bucket(_read(row, "keys", np.uint64), buckets)
    out = np.empty(len(order), kind)
    out[order] = np.concatenate([_read(a, name, kind) for a in sorted(row["answers"], key=lambda a: a["bucket"])])
    return out


def _with_answers(texts: DataFrame, words: DataFrame, *names: str) -> DataFrame:
    answers = words.where("batch >= 0").groupBy("batch").agg(F.collect_list(F.struct("bucket", *names)).alias("answers"))
    return texts.join(answers, "batch")


def _classed(texts: DataFrame, frequent: _Frequent, rounds: int = ROUNDS) -> DataFrame:
    """For every batch and bucket of keys: each key's count in all texts learned from, and its class.

    In each round every word that is not frequent moves to its best class.  The row of each
    bucket with batch -1 has the number of tokens and of words by class.
    """
    buckets, classes = _buckets(texts), frequent.n_classes
    side = classes + 1
    rows, kinds = texts, lambda row: frequent.kinds(_read(row, "keys", np.uint64))
    for _ in range(rounds):
        words = _moved(rows, kinds, _pair_counts(rows.drop("ids", "counts"), side, kinds), frequent, buckets)
        rows = _with_answers(texts, words, "kinds")
        kinds = lambda row: _answered(row, "kinds", np.uint16, buckets)
    return words


def _moved(texts: DataFrame, kinds, joint: np.ndarray, frequent: _Frequent, buckets: int) -> DataFrame:
    """One round of moves by the neighbours' present classes, which ``kinds(row)`` has for a batch's words."""
    side = len(joint)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, counts = _read(row, "keys", np.uint64), _read(row, "counts", np.int32)
            codes, inner = _pairs(row)
            own, order = _by_bucket(keys, buckets)
            rank = np.empty(len(keys), np.int64)
            rank[order] = np.arange(len(keys))
            now = kinds(row).astype(np.int64)
            line, word = now[codes], rank[codes]
            near = np.concatenate([word[inner] * (2 * side) + line[inner + 1], word[inner + 1] * (2 * side) + side + line[inner]])
            near, given = np.unique(near, return_counts=True)
            sizes = np.bincount(near // (2 * side), minlength=len(keys))
            slots = near % (2 * side)
            present, cuts = np.unique(own[order], return_index=True)
            cuts = np.append(cuts, len(keys))
            ends = np.append(0, np.cumsum(sizes))[cuts]
            cut = lambda x, at, kind: pa.array([_packed(x[a:b].astype(kind)) for a, b in zip(at, at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(present.astype(np.int32)), pa.array(np.full(len(present), row["batch"])),
                 cut(keys[order], cuts, np.uint64), cut(counts[order], cuts, np.int32), cut(now[order], cuts, np.uint16),
                 cut(sizes, cuts, np.int32), cut(slots, ends, np.uint16), cut(given, ends, np.int32)],
                ["bucket", "batch", "keys", "counts", "kinds", "sizes", "slots", "given"])

    def answered(table: pa.Table) -> pa.Table:
        rows = table.select(["bucket", "batch"]).to_pylist()
        split = lambda name, kind: [np.frombuffer(zlib.decompress(x.as_py()), kind) for x in table[name]]
        join = lambda name, kind: np.concatenate(split(name, kind))
        asked_keys = split("keys", np.uint64)
        keys, first, at = np.unique(np.concatenate(asked_keys), return_index=True, return_inverse=True)
        counts = np.bincount(at, join("counts", np.int32), len(keys)).astype(np.int64)
        near = np.repeat(at, join("sizes", np.int32)) * (2 * side) + join("slots", np.uint16)
        near, same = np.unique(near, return_inverse=True)
        given = np.bincount(same, join("given", np.int32), len(near))
        chosen = best_classes(joint, len(keys), near // (2 * side), near % (2 * side), given, join("kinds", np.uint16)[first])
        often = frequent.kinds(keys)
        chosen = np.where(often < side - 1, often, chosen)
        known = counts > 0
        totals = np.stack([np.bincount(chosen, counts, side - 1), np.bincount(chosen[known], minlength=side - 1)])
        cuts = np.cumsum([0, *map(len, asked_keys)])
        part = lambda x: [_packed(x[at[a:b]]) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"bucket": pa.array([rows[0]["bucket"]] * (len(rows) + 1), pa.int32()),
                         "batch": pa.array([*(r["batch"] for r in rows), -1], pa.int64()),
                         "counts": pa.array([*part(counts), totals.astype(np.int64).tobytes()], pa.binary()),
                         "kinds": pa.array([*part(chosen.astype(np.uint16)), b""], pa.binary())})

    sent = texts.drop("ids").mapInArrow(asked, "bucket int, batch long, keys binary, counts binary, kinds binary, "
                                               "sizes binary, slots binary, given binary")
    return stored(sent.groupBy("bucket").applyInArrow(answered, "bucket int, batch long, counts binary, kinds binary"),
                  "brown-words")


def score(docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a class model of the texts where ``learned`` holds.

    Words are compared with A-Z in lower case, and every text has an end, which
    counts as a token; a NULL text has nothing else.  All words not learned are
    one word, which takes ``DISCOUNT`` from the count of each word of its class.

    Returns the id, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (single words with half a count added to each) and ``score``.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(learned, F.lit(True)).alias("learned"))
    texts = _encoded(rows)
    frequent = _cluster(texts)
    side, buckets = frequent.n_classes, _buckets(texts)
    line_type = np.uint8 if side < 255 else np.uint16
    unknown = np.iinfo(line_type).max
    words = _classed(texts, frequent)
    totals = np.zeros((2, side), np.int64)
    for row in words.where("batch = -1").select("counts").toLocalIterator():  # one short row per bucket
        totals += np.frombuffer(row[0], np.int64).reshape(2, -1)
    n, distinct = int(totals[0].sum()), int(totals[1].sum())
    sizes = np.maximum(totals[0], 1)
    unseen = np.clip(DISCOUNT * totals[1] / sizes, 1e-12, None)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            codes, lengths = _read(row, "codes", np.int32), row["sizes"]
            counts, kinds = _answered(row, "counts", np.int64, buckets), _answered(row, "kinds", np.uint16, buckets)
            base = np.log10((counts + 0.5) / (n + 0.5 * (distinct + 1)))
            within = np.where(counts > 0, np.log10(np.maximum(counts - DISCOUNT, DISCOUNT) / sizes[kinds]), 0)
            kinds = np.where(counts > 0, kinds, unknown).astype(line_type)
            begins = np.cumsum([0, *lengths])[:-1]
            sums = lambda x: np.add.reduceat(x[codes], begins)
            cuts = np.append(begins, len(codes))
            line = kinds[codes]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], id_type), pa.array(row["learned"]),
                 pa.array(np.array(lengths, np.int64)), pa.array(sums((counts > 0).astype(np.int64))),
                 pa.array(sums(base)), pa.array(sums(within)),
                 pa.array([line[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["id", "learned", "n_tokens", "n_known", "base_score", "emission", "line"])

    kind = rows.schema["id"].dataType
    id_type = to_arrow_type(kind)
    joined = _with_answers(texts.select("batch", "ids", "learned", "sizes", "codes", "keys"), words, "counts", "kinds")
    lines = stored(joined.mapInArrow(looked_up, schema(
        "learned boolean, n_tokens long, n_known long, base_score double, emission double, line binary", id=kind)),
        "brown-lines")
    texts.unpersist()

    def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(side * side, np.int64)
        for batch in text_slices(batches, "line"):
            line, begins = _lines(batch["line"], line_type)
            before = _shifted(line, begins).astype(np.int64)
            known = (line != unknown) & (before != unknown)
            sums += np.bincount(before[known] * side + line[known], minlength=side * side)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(side * side)), pa.array(sums)], ["pair", "n"])

    counted = (lines.where("learned").select("line").mapInArrow(moves, "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).collect())
    follow = np.zeros(side * side)
    for pair, count in counted:
        follow[pair] = count
    follow = follow.reshape(side, side) + 0.5
    follow /= follow.sum(1, keepdims=True)
    # An unknown word may be of any class; the likeliest one stands before the next word.
    guessed = (follow * unseen).argmax(1).astype(line_type)
    step = np.log10(np.column_stack([follow, follow @ unseen]))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "line"):
            line, begins = _lines(batch["line"], line_type)
            known = line != unknown
            state = line.copy()
            while len(open_ := np.flatnonzero(state == unknown)):
                before = _shifted(state, begins)[open_]
                ready = before != unknown
                state[open_[ready]] = guessed[before[ready]]
            chances = step[_shifted(state, begins), np.where(known, line, side)]
            total = np.add.reduceat(chances, begins[:-1]) + batch["emission"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("id", "learned", "n_tokens", "n_known", "base_score")), pa.array(total)],
                ["id", "learned", "n_tokens", "n_known", "base_score", "score"])

    return lines.mapInArrow(finished, schema(
        "learned boolean, n_tokens long, n_known long, base_score double, score double", id=kind)).select(
        F.col("id").alias(id_column), "learned", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        "base_score", "score")


def _lines(lines: pa.Array, kind) -> tuple[np.ndarray, np.ndarray]:
    """All classes of some lines in one array, and where each line begins (with the total)."""
    lines = pa.concat_arrays([lines.cast(pa.large_binary())])
    begins = np.frombuffer(lines.buffers()[1], np.int64)[:len(lines) + 1]
    line = np.frombuffer(lines.buffers()[2], np.uint8)[begins[0]:begins[-1]].view(kind)
    return line, (begins - begins[0]) // line.itemsize


def _shifted(line: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The class before each word; before a text's first word that of an end, which each line has last."""
    before = np.empty_like(line)
    before[1:] = line[:-1]
    end = line[begins[1:] - 1]
    before[begins[:-1]] = np.where(end == np.iinfo(line.dtype).max, 0, end)
    return before
