"""Default rates of segments against plain counting.  The small table is made up."""

import random
from collections import Counter
from itertools import combinations

import pytest

from lendlake.operators import segments
from lendlake.plans import monitoring

COLUMNS = ["kind", "home", "job", "one"]


def plain(rows, columns, min_rows, min_share):
    rows = [r for r in rows if r[0] is not None]
    n, bad = Counter(), Counter()
    for label, *values in rows:
        for size in range(1, len(columns) + 1):
            for chosen in combinations(range(len(columns)), size):
                segment = tuple(columns[i] for i in chosen), tuple(values[i] for i in chosen)
                n[segment] += 1
                bad[segment] += label == 1
    return {s: (c, bad[s]) for s, c in n.items() if c >= min_rows and c >= min_share * len(rows)}


def found(df):
    rows = df.collect()
    out = {(tuple(r.segment_columns), tuple(r.segment_values)): (r.n, r.n_default) for r in rows}
    assert len(out) == len(rows) and all(r.default_rate == r.n_default / r.n for r in rows)
    return out


@pytest.mark.parametrize("n,part", [(900, 100), (900, 10_000), (40, 10), (0, 10)])
def test_segments_equal_plain_counts(spark, monkeypatch, n, part):
    monkeypatch.setattr(segments, "ROWS_PER_PART", part)
    draw = random.Random(5)
    rows = [(draw.choice([0, 0, 1, None]), draw.choice(["a", "A", "a ", None]), draw.choice(["x", "x", "x", "é"]),
             draw.choice([None, str(draw.randrange(60))]), "same") for _ in range(n)]
    table = spark.createDataFrame(rows, "label long, kind string, home string, job string, one string")
    got = found(segments.default_rates(table, COLUMNS, "label", 5, 0.05))
    assert got == plain(rows, COLUMNS, 5, 0.05) and bool(got) == bool(n)


def test_segments_of_applications(spark, odd):
    got = found(monitoring.default_rate_by_segment(spark, odd))
    applications = spark.read.parquet(f"{odd}/application_train.parquet")
    names = segments.text_columns(applications)
    rows = [tuple(r) for r in applications.select("target", *names).collect()]
    singles = {s: c for s, c in got.items() if len(s[0]) == 1}
    kept = [r for r in rows if r[0] is not None]
    assert singles and all(n >= 30 for n, _ in got.values())
    for (columns, values), (n, bad) in random.Random(1).sample(sorted(got.items(), key=str), min(300, len(got))):
        at = [1 + names.index(c) for c in columns]
        same = [r for r in kept if all(r[i] == v for i, v in zip(at, values))]
        assert (len(same), sum(r[0] == 1 for r in same)) == (n, bad)
        for i in range(len(columns) if len(columns) > 1 else 0):
            assert got[columns[:i] + columns[i + 1:], values[:i] + values[i + 1:]][0] >= n
