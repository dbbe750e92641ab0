"""Personal data in texts: fixed patterns, and a character model for what they miss.

The patterns find e-mail and IP addresses, card and phone numbers in their usual
forms.  A bidirectional LSTM over characters, with a conditional random field on
top, learns from the places that the patterns find and from rewritten copies of
them (``name (at) host (dot) com``), so that it also knows other forms and numbers
with a slip.  It reads texts in overlapping windows; every character takes its tag
from the window in which it lies farthest from the edges, and spans are read off
the tags of the whole text, so they may be longer than a window.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from lendlake.llm.stored import stored
from lendlake.llm.words import ranges, text_bytes, text_slices

KINDS = ("email", "ip", "card", "phone")
HOST = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(rb"[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
MAILBOX = np.zeros(256, bool)
MAILBOX[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"]] = True

# Character classes: each letter without case, any digit, each other ASCII character, the rest.
CLASSES = 64
CLASS = np.full(256, 1, np.uint8)
CLASS[32:127] = [2 if chr(b).isdigit() else 3 + b % 32 if chr(b).isalpha() else 0 for b in range(32, 127)]
CLASS[[b for b in range(32, 127) if not chr(b).isalnum()]] = np.arange(30, 63)
CLASS[[9, 10, 11, 12, 13]] = 63
WINDOW, MARGIN = 256, 32
CONTEXT, TRAINED = 192, 96  # characters kept around an example, and read of it at a time


def one_byte_each(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first UTF-8 byte of every character of all texts, and where each text begins (with the total)."""
    data, begins = text_bytes(texts)
    first = (data & 0xC0) != 0x80
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(first, out=before[1:])
    return data[first], before[begins]


def _valid_card(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(chars: np.ndarray, begins: np.ndarray, check_cards: bool = True) -> list[tuple[int, int, int, int]]:
    """``(text, start, end, kind)`` of everything the patterns find; kinds are numbered from 1.

    Without ``check_cards`` a card number needs no right check digit.
    """
    flat, found = chars.tobytes(), []
    last = [0] * 5

    def add(kind: int, text: int, start: int, match: re.Match | None, good) -> None:
        if match:
            last[kind] = match.end()
            if good(match[0]):
                found.append((text, start - int(begins[text]), match.end() - int(begins[text]), kind))

    def card(number: bytes) -> bool:
        digits = [b - 48 for b in number if b > 47]
        return 14 <= len(digits) <= 19 and (not check_cards or _valid_card(digits))

    at = np.flatnonzero(chars == 64)
    others = np.flatnonzero(~MAILBOX[chars]) if len(at) else at
    owners = np.searchsorted(begins, at, "right") - 1
    for place, text, k in zip(at.tolist(), owners.tolist(), np.searchsorted(others, at).tolist()):
        start = max(int(others[k - 1]) + 1 if k else 0, last[1], int(begins[text]))
        if start < place:
            add(1, text, start, HOST.match(flat, place, int(begins[text + 1])), lambda m: True)
    digit = (chars >= 48) & (chars <= 57)
    starts = digit.copy()
    starts[1:] &= ~digit[:-1]
    edges = begins[:-1][begins[:-1] < len(chars)]
    starts[edges] = digit[edges]
    starts = np.flatnonzero(starts)
    owners = np.searchsorted(begins, starts, "right") - 1
    for start, text, end in zip(starts.tolist(), owners.tolist(), begins[owners + 1].tolist()):
        if start >= last[2]:
            add(2, text, start, IP.match(flat, start, end), lambda m: all(len(p.lstrip(b"0")) < 4 and int(p[-4:]) < 256 for p in m.split(b".")))
        if start >= last[3]:
            add(3, text, start, NUMBER.match(flat, start, end), card)
    plus = np.flatnonzero(chars == 43)
    owners = np.searchsorted(begins, plus, "right") - 1
    for start, text, end in zip(plus.tolist(), owners.tolist(), begins[owners + 1].tolist()):
        if start >= last[4]:
            add(4, text, start, PHONE.match(flat, start, end), lambda m: 10 <= sum(47 < b < 58 for b in m) <= 15)
    return found


@dataclass
class _Reader:
    """An LSTM over character classes in one direction.  Its gates are (1 + tanh) / 2, a sigmoid of twice the input."""

    inputs: np.ndarray  # (4 x hidden, CLASSES): input, forget and output gates, then the new content
    moves: np.ndarray  # (4 x hidden, hidden)
    out: np.ndarray  # (tags, hidden)

    def read(self, codes: np.ndarray, order: range, scores: np.ndarray, kept: list | None = None) -> None:
        """Add the scores of every tag, of shape (places, tags, texts), for ``codes`` of shape (places, texts)."""
        hidden, n = self.moves.shape[1], codes.shape[1]
        h, c = np.zeros((hidden, n), np.float32), np.zeros((hidden, n), np.float32)
        for t in order:
            z = self.inputs.take(codes[t], 1, mode="clip")
            z += self.moves @ h
            np.tanh(z, out=z)
            gates = z[:3 * hidden] * np.float32(0.5)
            gates += np.float32(0.5)
            before, c = c, gates[hidden:2 * hidden] * c
            c += gates[:hidden] * z[3 * hidden:]
            squashed = np.tanh(c)
            if kept is not None:
                kept.append((t, h, before, z, gates, squashed))
            h = gates[2 * hidden:] * squashed
            scores[t] += self.out @ h

    def scan(self, codes: np.ndarray, order: range, scores: np.ndarray) -> None:
        """Add the same scores as ``read``, in half the time, where no gradients are needed.

        Each gate has its own block of memory, and ``exp`` gives all of them, since it
        takes half as long as ``tanh``: (1 + tanh(x)) / 2 = 1 / (1 + exp(-2x)).
        """
        hidden, n = self.moves.shape[1], codes.shape[1]
        by_gate = lambda w: np.ascontiguousarray(-2 * w.reshape(4, hidden, -1).swapaxes(1, 2))
        inputs, moves = by_gate(self.inputs), by_gate(self.moves)
        h, c = np.zeros((n, hidden), np.float32), np.zeros((n, hidden), np.float32)  # c holds -2 times the content
        z, moved = np.empty((4, n, hidden), np.float32), np.empty((4, n, hidden), np.float32)
        with np.errstate(over="ignore"):  # 1 / infinity is a closed gate
            for t in order:
                inputs.take(codes[t], 1, out=z, mode="clip")
                z += np.matmul(h, moves, out=moved)
                np.exp(z, out=z)
                z += 1
                np.divide(1, z, out=z)
                take, keep, give, new = z
                c *= keep
                new *= -4
                new += 2
                new *= take
                c += new
                np.exp(c, out=h)
                h += 1
                np.divide(2, h, out=h)
                h -= 1
                h *= give
                scores[t] += self.out @ h.T

    def slopes(self, codes: np.ndarray, kept: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given those of the scores."""
        hidden, n = self.moves.shape[1], codes.shape[1]
        h_slope, c_slope = np.zeros((hidden, n), np.float32), np.zeros((hidden, n), np.float32)
        moves, out, by_place = np.zeros_like(self.moves), np.zeros_like(self.out), []
        for t, h, before, z, gates, squashed in reversed(kept):
            i, f, o, new = gates[:hidden], gates[hidden:2 * hidden], gates[2 * hidden:], z[3 * hidden:]
            out += slope[t] @ (o * squashed).T
            h_slope += self.out.T @ slope[t]
            c_slope += h_slope * o * (1 - squashed ** 2)
            z_slope = np.concatenate([c_slope * new, c_slope * before, h_slope * squashed, c_slope * i]) * (1 - z ** 2)
            z_slope[:3 * hidden] *= 0.5
            moves += z_slope @ h.T
            by_place.append(z_slope)
            h_slope, c_slope = self.moves.T @ z_slope, c_slope * f
        read = np.concatenate([codes[k[0]] for k in reversed(kept)])
        return [np.concatenate(by_place, 1) @ (read[:, None] == np.arange(CLASSES)).astype(np.float32), moves, out]


@dataclass
class Tagger:
    """Tags characters with 0 (nothing) or a kind.  ``moves`` scores a tag by that before it."""

    readers: tuple[_Reader, _Reader]
    moves: np.ndarray

    def scores(self, codes: np.ndarray, kept: tuple[list, list] | None = None) -> np.ndarray:
        places = range(len(codes))
        found = np.zeros((len(codes), len(self.moves), codes.shape[1]), np.float32)
        for side, reader in enumerate(self.readers):
            order = places[::1 - 2 * side]
            reader.read(codes, order, found, kept[side]) if kept else reader.scan(codes, order, found)
        return found

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The best sequence of tags for every column of ``codes``."""
        scores = self.scores(codes)
        kinds = range(1, len(self.moves))
        best, back = scores[0], np.zeros(scores.shape, np.uint8)
        for t in range(1, len(codes)):
            ahead = best.copy()
            back[t] = np.arange(len(best))[:, None]
            ahead += np.diag(self.moves)[:, None]
            for k in kinds:  # between two kinds there is always a character of neither
                for a, b in ((k, 0), (0, k)):
                    other = best[a] + self.moves[a, b]
                    back[t, b][other > ahead[b]] = a
                    np.maximum(ahead[b], other, out=ahead[b])
            best = ahead + scores[t]
        tags = np.empty(codes.shape, np.uint8)
        tags[-1] = best.argmax(0)
        columns = np.arange(codes.shape[1])
        for t in range(len(codes) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t], columns]
        return tags

    def spans(self, chars: np.ndarray, begins: np.ndarray, shortest: int = 7, longest: int = 100) -> list[tuple[int, int, int, int]]:
        """``(text, start, end, kind)`` of all runs of a tag with ``shortest`` to ``longest`` characters."""
        sizes = np.diff(begins)
        windows = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), windows)
        start = WINDOW * ranges(np.zeros(len(sizes), np.int64), windows) + begins[text]
        classes, tags = CLASS[chars], np.zeros(len(chars), np.uint8)
        for i in range(0, len(text), 4096):
            at = start[i:i + 4096] + np.arange(-MARGIN, WINDOW + MARGIN)[:, None]
            low, high = begins[text[i:i + 4096]], begins[text[i:i + 4096] + 1]
            codes = np.where((at >= low) & (at < high), classes[np.clip(at, 0, len(chars) - 1)], 0)
            own, inner = self.tags(codes)[MARGIN:-MARGIN], at[MARGIN:-MARGIN]
            tags[inner[inner < high]] = own[inner < high]
        changes = np.ones(len(tags), bool)
        changes[1:] = tags[1:] != tags[:-1]
        changes[begins[:-1][sizes > 0]] = True
        firsts = np.flatnonzero(changes)
        ends = np.append(firsts[1:], len(tags))
        chosen = (tags[firsts] > 0) & (ends - firsts >= shortest) & (ends - firsts <= longest)
        firsts, ends = firsts[chosen], ends[chosen]
        owners = np.searchsorted(begins, firsts, "right") - 1
        return [*zip(owners.tolist(), (firsts - begins[owners]).tolist(), (ends - begins[owners]).tolist(), tags[firsts].tolist())]


def _chances(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every tag at every place by forward-backward, and expected moves between tags."""
    local = np.exp(scores - scores.max(1, keepdims=True))
    steps = np.exp(moves)
    forward, backward, expected = np.empty_like(local), np.ones_like(local), np.zeros_like(moves)
    forward[0] = local[0] / local[0].sum(0)
    for t in range(1, len(local)):
        step = (steps.T @ forward[t - 1]) * local[t]
        forward[t] = step / step.sum(0)
    for t in range(len(local) - 2, -1, -1):
        ahead = local[t + 1] * backward[t + 1]
        backward[t] = steps @ ahead
        expected += steps * ((forward[t] / (forward[t] * backward[t]).sum(0)) @ ahead.T)
        backward[t] /= backward[t].sum(0)
    both = forward * backward
    return both / both.sum(1, keepdims=True), expected


def _rewritten(kind: int, span: bytes, random: np.random.Generator) -> bytes:
    """A labelled span in a form that the patterns do not cover, as people write it to hide it from programs."""
    pick = lambda *options: options[random.integers(len(options))]
    if kind == 1:
        at, dot = pick((b" at ", b" dot "), (b"(at)", b"(dot)"), (b" (at) ", b" (dot) "), (b"[at]", b"."), (b" [at] ", b" [dot] "))
        name, host = span.split(b"@")
        return name + at + host.replace(b".", dot)
    digits = bytes(b for b in span if 47 < b < 58)
    if kind == 3:
        return pick(b".", b"/", b"  ", b" - ").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == 4:
        return pick(b"00" + digits[:-7], b"(" + digits[:-7] + b")", b"+" + digits[:-7] + b"/") + pick(b" ", b"-", b".") + pick(b" ", b"-", b".").join([digits[-7:-4], digits[-4:]])
    return span.replace(b".", pick(b" . ", b"[.]", b"(.)"))


def examples(docs: DataFrame, per_kind: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Places to learn from: ``label``, ``draw``, ``chars`` (first bytes of characters) and where the span is in them.

    Labels 1 to 4 are kinds; 5 is a digit outside of any span and 0 any place of
    a text.  Of every slice of texts, ``per_kind`` of each label (four times as
    many of label 0) with the least draws (hashes of id and place) are returned.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.col(text_column).alias("text"))

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chars, begins = one_byte_each(batch["text"])
            ids = batch["id"].to_pylist()
            spans = pattern_spans(chars, begins, check_cards=False)
            free = (chars >= 48) & (chars <= 57)
            for text, start, end, _ in spans:
                free[begins[text] + start:begins[text] + end] = False
            free[1:] &= ~free[:-1]
            free = np.flatnonzero(free)
            owners = np.searchsorted(begins, free, "right") - 1
            spans += [(t, p, p, 5) for t, p in zip(owners.tolist(), (free - begins[owners]).tolist())]
            spans += [(t, p, p, 0) for t, size in enumerate(np.diff(begins).tolist()) if size
                      for p in [xxhash.xxh3_64_intdigest(ids[t], 1) % size]]
            ordered = sorted((label, xxhash.xxh3_64_intdigest(f"{ids[t]}:{a}") >> 1, t, a, b) for t, a, b, label in spans)
            kept, held = [], [0] * 6
            for label, draw, t, a, b in ordered:
                if held[label] < per_kind * (1 if label else 4) and b - a <= TRAINED:
                    held[label] += 1
                    low = max(int(begins[t]), int(begins[t]) + (a + b - CONTEXT) // 2)
                    text = chars[low:min(low + CONTEXT, int(begins[t + 1]))].tobytes()
                    kept.append((label, draw, text, a + int(begins[t]) - low, b + int(begins[t]) - low))
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                    zip(*kept), (pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int32()))], ["label", "draw", "chars", "start", "end"])

    return rows.mapInArrow(drawn, "label int, draw long, chars binary, start int, end int")


def _train(by_label: list[list[tuple[bytes, int, int]]], steps: int, hidden: int, seed: int) -> Tagger:
    """Fit to examples (characters, start and end of the span) of every label with Adam."""
    random = np.random.default_rng(seed)
    tags = len(KINDS) + 1
    normal = lambda *shape: (random.normal(size=shape) * 0.3).astype(np.float32)
    model = Tagger(tuple(_Reader(normal(4 * hidden, CLASSES), normal(4 * hidden, hidden), normal(tags, hidden)) for _ in range(2)),
                   np.where((np.arange(tags)[:, None] * np.arange(tags) > 0) & ~np.eye(tags, dtype=bool), -30, 0).astype(np.float32))
    for reader in model.readers:
        reader.inputs[hidden:2 * hidden] += 0.5  # remember at first
    allowed = model.moves > -30
    labels = [k for k in (0, 0, 0, 1, 2, 3, 4, 5) if by_label[k]]
    weights = [w for r in model.readers for w in (r.inputs, r.moves, r.out)] + [model.moves]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        codes, truth = np.zeros((TRAINED, 128), np.uint8), np.zeros((TRAINED, 128), np.int64)
        for column in range(128):
            rows = by_label[label := labels[random.integers(len(labels))]]
            chars, start, end = rows[random.integers(len(rows))]
            span = chars[start:end]
            if 0 < label < 5 and random.random() < 0.4:
                span = _rewritten(label, span, random)
            text = chars[:start] + span + chars[end:]
            shift = int(random.integers(max(0, min(start, start + len(span) - TRAINED)), start + 1))
            part = np.frombuffer(text[shift:shift + TRAINED], np.uint8)
            codes[:len(part), column] = CLASS[part]
            if 0 < label < 5:
                truth[start - shift:start - shift + len(span), column] = label
        kept = ([], [])
        scores = model.scores(codes, kept)
        chances, expected = _chances(scores, model.moves)
        slope = (np.arange(tags)[:, None] == truth[:, None]).astype(np.float32) - chances
        moves = -expected
        np.add.at(moves, (truth[:-1], truth[1:]), 1)
        slopes = [s for r, k in zip(model.readers, kept) for s in r.slopes(codes, k, slope)] + [moves * allowed]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for weight, s, mean, square in zip(weights, slopes, means, squares):
            s /= 128
            mean += 0.1 * (s - mean)
            square += 0.01 * (s * s - square)
            weight += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return model


def fit(docs: DataFrame, per_kind: int = 400, steps: int = 450, hidden: int = 12, seed: int = 0,
        id_column: str = "doc_id", text_column: str = "text") -> Tagger | None:
    """Learn from a bounded sample; None where the patterns find nothing to learn from.

    It has at most ``per_kind`` spans of each kind, as many digits outside of spans and four times as many other places.
    Card numbers with a wrong check digit count as labelled spans here: a slip does
    not make them less personal.
    """
    found = stored(examples(docs, per_kind, id_column, text_column), "examples")
    drawn = [found.where(F.col("label") == k).orderBy("draw", "chars", "start").limit(per_kind * (1 if k else 4)) for k in range(6)]

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((tuple(r.values()) for b in batches for r in b.to_pylist()))
        by_label = [[r[2:] for r in rows if r[0] == k] for k in range(6)]
        if any(by_label[1:5]):
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(_train(by_label, steps, hidden, seed))]})

    # One task trains on the bounded sample, so that the driver stays free and a lost executor costs only a rerun.
    model = reduce(DataFrame.unionByName, drawn).coalesce(1).mapInArrow(learned, "model binary").first()
    return model and pickle.loads(model[0])


def find(docs: DataFrame, model: Tagger | None, text_column: str = "text") -> DataFrame:
    """Add ``spans`` to every row: kind, start and end (characters from 0, end exclusive) and whether a pattern found it.

    The model's spans are added where they touch none of the patterns'.  NULL and
    empty texts have none.  An existing column ``spans`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c != "spans"]
    one = StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()).add("by_pattern", BooleanType())
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            chars, begins = one_byte_each(batch["text"])
            spans = [[] for _ in range(len(batch))]
            for text, *span in pattern_spans(chars, begins):
                spans[text].append((*span, True))
            for text, start, end, tag in shared.value.spans(chars, begins) if shared.value else ():
                if all(end < a or b < start for a, b, _, known in spans[text] if known):
                    spans[text].append((start, end, tag, False))
            listed = [[dict(kind=KINDS[k - 1], start=a, end=b, by_pattern=p) for a, b, k, p in sorted(s, key=lambda x: (x[0], x[2]))]
                      for s in spans]
            yield pa.RecordBatch.from_arrays([*batch["row"].flatten(), pa.array(listed, pa.list_(kind))], [*own, "spans"])

    rows = docs.select(F.struct(*own).alias("row"), F.col(text_column).alias("text"))
    return rows.mapInArrow(found, StructType([docs.schema[c] for c in own]).add("spans", ArrayType(one)))
