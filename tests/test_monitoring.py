"""Roll rates against the expected-result SQL, feature drift against a plain version.  Small tables are made up."""

import math
import random
from collections import Counter

import pytest

from lendlake.operators import delinquency, drift
from lendlake.plans import monitoring
from lendlake.plans.sql import expected_sql
from tests.helpers import assert_same, duck, to_pandas

FEATURES = "sk_id_curr long, score double, n long, kind string, gone double"


def test_roll_rates_match_expected_sql(spark, odd):
    got = to_pandas(monitoring.delinquency_roll_rates(spark, odd))
    want = duck(odd).execute(expected_sql("delinquency_roll_rates")).df()
    assert len(got) and set(got.credit_type.isna()) == {True, False}
    assert_same(got, want, ["credit_type", "from_status", "to_status"])


def test_roll_rates_bridge_no_gap_and_count_copies_once(spark):
    balance = spark.createDataFrame(
        [(1, -3, "0"), (1, -2, "1 "), (1, -2, "1"), (1, 0, "C"), (2, -1, "0"), (2, 0, "1"), (2, 0, "X")],
        "sk_id_bureau long, months_balance long, status string")
    bureau = spark.createDataFrame([(1, "Car loan")], "sk_id_bureau long, credit_type string")
    got = sorted(map(tuple, delinquency.roll_rates(balance, bureau).collect()), key=str)
    assert got == [("Car loan", "0", "1", 1, 1.0), (None, "0", "1", 1, 0.5), (None, "0", "X", 1, 0.5)]


def _plain(training, scoring):
    out = {}
    for i, name in enumerate(["score", "n", "kind", "gone"], 1):
        sides = [[None if r[i] is None or r[i] != r[i] else r[i] for r in rows] for rows in (training, scoring)]
        numbers = sorted(round(v, 9) for v in sides[0] if isinstance(v, (int, float)))
        cuts = sorted({numbers[math.ceil(k * len(numbers) / 10) - 1] for k in range(1, 10)}) if numbers else []
        place = lambda v: v if v is None or isinstance(v, str) else sum(c < round(v, 9) for c in cuts)
        p, q = (Counter(map(place, s)) for s in sides)
        shares = [(max(p[b] / max(1, len(training)), 1e-4), max(q[b] / max(1, len(scoring)), 1e-4)) for b in {*p, *q}]
        psi = sum((b - a) * math.log(b / a) for a, b in shares) if training and scoring else None
        out[name] = (len(shares), psi)
    return out


def _rows(n, shift, seed):
    rng = random.Random(seed)
    return [(i, rng.choice([None, float("nan"), rng.gauss(shift, 1), 0.5, -0.0]), rng.randrange(4),
             rng.choice(["a", "A", "", None, "new"][: 4 + (shift > 0)]), None if shift == 0 else float(i)) for i in range(n)]


@pytest.mark.parametrize("sizes", [(400, 150), (7, 3), (0, 5), (5, 0), (0, 0)])
def test_feature_drift_matches_plain_version(spark, sizes):
    training, scoring = _rows(sizes[0], 0, 1), _rows(sizes[1], 1, 2)
    found = drift.stability_index(spark.createDataFrame(training, FEATURES), spark.createDataFrame(scoring, FEATURES),
                                  "sk_id_curr")
    got = {r.feature: (r.n_bins, r.psi) for r in found.collect()}
    want = _plain(training, scoring)
    assert {f: n for f, (n, _) in got.items()} == {f: n for f, (n, _) in want.items()}
    for feature, (_, psi) in want.items():
        assert got[feature][1] == (None if psi is None else pytest.approx(psi))
