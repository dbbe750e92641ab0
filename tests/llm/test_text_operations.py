"""Rewriting, spelling variants and personal data against plain versions of the same rules.  All texts are made up."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.llm import fill_middle, private_data, spelling

ODD = ["", None, "a", "é", "ñandú 日本語 🙂 end", "has <M> inside", "<P", "S>", "x" * 5000, "🙂" * 999, "\n\t ", "a\u0000b"]


def test_code_points_are_counted_and_found():
    texts = [t or "" for t in ODD]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    points, place = fill_middle.CodePoints(data), [0]
    for c in "".join(texts):
        place.append(place[-1] + len(c.encode()))
    assert points.after(np.arange(len(place))).tolist() == place
    assert points.before(np.array(place)).tolist() == list(range(len(place)))


def test_rewritten_texts(spark):
    rows = [(i, t, "own") for i, t in enumerate(ODD * 12)] + [(3, "é", "own")]  # the last row repeats another
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = fill_middle.rewrite(docs)
    assert found.columns == ["doc_id", "text", "form", "n_units", "prefix_units", "middle_units"]
    back = found.withColumn("back", fill_middle.restored(F.col("text"), F.col("form"))).collect()
    assert len(back) == len(rows)
    forms = Counter()
    for r in back:
        text = rows[r.doc_id][1] or ""
        h = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want = ("plain", text, None, None)
        else:
            parts = f"<P>{text[:a]}", f"<S>{text[b:]}"
            spm = h[3] % 100 < 20
            want = ("spm" if spm else "psm", "".join(parts[::-1] if spm else parts) + f"<M>{text[a:b]}", a, b - a)
        assert (r.form, r.text, r.prefix_units, r.middle_units) == want and r.n_units == len(text) and r.back == text
        forms[r.form] += 1
    assert len(forms) == 3


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("most", [4096, 8])
def test_spelling_variants(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST_WORDS", most)
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcéèz"), size)) for size in random.integers(4, 8, 250)] + ["x" * 5000, "x" * 5001]
    texts = [" ".join(random.choice(words, 300)) + " x-Ray " + "x" * 5000 + ("é" * i) for i in range(12)] * 3
    texts += [None, "", "ZZZZZ zzzzzé ÉÉÉÉÉ 1 ×××××", " ".join(["abcab"] * 900 + ["abcac"] * 900 + ["abca"] * 900)]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    counts = Counter()
    for i, t in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    found = spelling.variants(spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string"), 97)).collect()
    assert len(found) == len(counts) and any(form.values())
    for r in found:
        root = r.word
        while form[root]:
            root = form[root]
        assert tuple(r) == (r.word, form[r.word], root, counts[r.word], len(near[r.word]), counts.get(form[r.word]))


def test_letters_that_differ_only_by_an_accent_are_one_edit(spark, monkeypatch):
    monkeypatch.setattr(spelling, "USUAL_WORDS", 4)
    letters = [*map(chr, range(97, 123)), *map(chr, range(0xC0, 0x100))]
    rows = [(f"{i:03}".translate(str.maketrans("0123456789", "bcdfghjklm")) + "xx" + c, 3 + i % 5)
            for i in range(3) for c in letters]
    found = spelling.near_words(spark.createDataFrame(rows, "word string, n long")).collect()
    words = [w for w, _ in rows]
    assert {r.word: r.n_near for r in found} == {w: sum(_near(v, w) for v in words) for w in words}


def _plain_spans(text):
    """The four patterns as they are usually written."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), m.end(), k) for k, (p, good) in enumerate(rules, 1) for m in re.finditer(p, text) if good(m[0]))


def test_patterns_find_what_regular_expressions_find():
    random = np.random.default_rng(1)
    parts = ["a@b.org", "@", ".", "_x@y.z.org", "é", " ", "-", "+", "1", "255", "256", "007", "1.2.3.4", "4111 1111 1111 1111",
             "4111111111111111", "+1 (201) 555-0123", "(", ")", "+44 20 7946 0958", "x", "\n", "0", "12-34"]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(4000)] + ["", None, "1" * 5000]
    found = [[] for _ in texts]
    for text, *span in private_data.pattern_spans(*private_data.one_byte_each(pa.array(texts, pa.string()))):
        found[text].append(tuple(span))
    assert [sorted(f) for f in found] == [_plain_spans(t or "") for t in texts]


def test_gradients_of_the_character_model():
    random = np.random.default_rng(0)
    normal = lambda *shape: random.normal(size=shape) * 0.5
    reader = private_data._Reader(normal(12, 64), normal(12, 3), normal(5, 3))
    codes, weights = random.integers(0, 64, (6, 4)).astype(np.uint8), normal(6, 5, 4)

    def total():
        scores = np.zeros((6, 5, 4))
        reader.read(codes, range(6), scores)
        return (scores * weights).sum()

    kept = []
    reader.read(codes, range(6), np.zeros((6, 5, 4)), kept)
    for values, slope in zip((reader.inputs, reader.moves, reader.out), reader.slopes(codes, kept, weights)):
        for at in [(1, 2), (0, 0), (4, 1)] + [(7, int(c)) for c in codes[:2, 0] if values.shape == (12, 64)]:
            old = values[at]
            values[at] = old + 1e-3
            up = total()
            values[at] = old - 1e-3
            assert slope[at] == pytest.approx((up - total()) / 2e-3, abs=2e-3)
            values[at] = old


def test_tagging_scores_equal_those_of_training():
    random = np.random.default_rng(3)
    normal = lambda *shape: random.normal(size=shape).astype(np.float32)
    readers = tuple(private_data._Reader(normal(48, 64) * 30, normal(48, 12), normal(5, 12)) for _ in range(2))
    model = private_data.Tagger(readers, normal(5, 5))
    codes = random.integers(0, 64, (50, 70)).astype(np.uint8)
    assert model.scores(codes) == pytest.approx(model.scores(codes, ([], [])), abs=1e-3)


def test_chances_and_best_tags_equal_those_of_all_sequences():
    from itertools import product
    random = np.random.default_rng(2)
    scores, moves = random.normal(size=(4, 3, 1)), random.normal(size=(3, 3))
    moves[1, 2] = moves[2, 1] = -30
    total, sums, steps = 0, np.zeros((4, 3)), np.zeros((3, 3))
    best = (-np.inf, None)
    for tags in product(range(3), repeat=4):
        score = sum(scores[t, k, 0] for t, k in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:]))
        best = max(best, (score, tags))
        total += np.exp(score)
        for t, k in enumerate(tags):
            sums[t, k] += np.exp(score)
        for a, b in zip(tags, tags[1:]):
            steps[a, b] += np.exp(score)
    chances, expected = private_data._chances(scores, moves)
    assert chances[:, :, 0] == pytest.approx(sums / total) and expected == pytest.approx(steps / total)
    model = private_data.Tagger((), moves)
    model.scores = lambda codes: scores
    assert tuple(model.tags(np.zeros((4, 1), np.uint8))[:, 0]) == best[1]


def _letters(random):
    words = ["".join(random.choice(list("abcdeilmnorstu"), size)) for size in random.integers(2, 9, 300)]
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    made = {1: lambda: f"{words[random.integers(300)]}.{digits(2)}@mail{digits(1)}.example.com",
            2: lambda: ".".join(map(str, random.integers(0, 256, 4))), 3: lambda: digits(16),
            4: lambda: f"+1 ({digits(3)}) 555-{digits(4)}"}
    run = lambda n: " ".join(random.choice(words, n))
    return made, run, digits


def test_model_finds_held_out_and_rewritten_spans(spark):
    random = np.random.default_rng(5)
    made, run, digits = _letters(random)
    texts = [f"{run(40)} {made[1 + i // 2 % 4]()} {run(200)}" if i % 2 else f"{run(99)} {digits(3)} {run(9)}" for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, None), (5000, ""), (5000, "")], "doc_id long, text string")
    model = private_data.fit(docs, steps=300)
    # Held out, and in forms that no pattern knows.
    planted = [(k, made[k]()) for k in (1, 2, 3, 4) for _ in range(40)]
    planted += [(1, f"{run(1)}.{digits(2)} (at) mail{digits(1)} (dot) example (dot) com") for _ in range(40)]
    tests = [f"{run(60)} {span} {run(30)}" for _, span in planted] + [run(90) for _ in range(200)]
    chars, begins = private_data.one_byte_each(pa.array(tests))
    found = model.spans(chars, begins)
    hit = {t for t, a, b, k in found if t < len(planted) and k == planted[t][0] and a < tests[t].index(planted[t][1]) + len(planted[t][1]) and b > tests[t].index(planted[t][1])}
    assert len(hit) >= 0.85 * len(planted) and sum(t >= len(planted) for t, *_ in found) <= 4
    # Rows keep their columns; the patterns' spans all stay.
    rows = private_data.find(docs.withColumn("spans", F.lit(1)), model).collect()
    assert len(rows) == 1203
    for r in rows:
        known = [(s.start, s.end, private_data.KINDS.index(s.kind) + 1) for s in r.spans if s.by_pattern]
        assert known == _plain_spans(r.text or "")


def test_empty_tables_and_texts_without_personal_data(spark):
    docs = spark.createDataFrame([(1, "no such thing")], "doc_id long, text string")
    none = docs.limit(0)
    assert private_data.fit(docs) is None and private_data.find(docs, None).first().spans == []
    results = [private_data.find(none, private_data.fit(none)), fill_middle.rewrite(none),
               spelling.variants(spelling.word_counts(none))]
    assert [r.count() for r in results] == [0, 0, 0]
