"""Ranking metrics: brute force over all pairs and the expected-result SQL."""

import random

import pytest
from pyspark.sql import functions as F

from lendlake.operators import metrics
from lendlake.plans import metrics as plans
from lendlake.plans.sql import expected_sql
from tests.helpers import assert_same, duck, to_pandas


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    n_pos = sum(1 for _, y in rows if y == 1)
    total, prev = 0.0, 0.0
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y != 1)
        total += (tp / n_pos - prev) * tp / (tp + fp)
        prev = tp / n_pos
    return total


def test_auc_and_ap_match_brute_force_with_ties(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 30)), int(rnd.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label long")
    for parts in (1, 3, 8):
        assert metrics.roc_auc(df, parts).first().roc_auc == pytest.approx(brute_auc(rows))
        assert metrics.average_precision(df, parts).first().average_precision == pytest.approx(brute_ap(rows))
    neg = df.select((-F.col("score")).alias("score"), "label")
    assert metrics.roc_auc(neg).first().roc_auc == pytest.approx(1 - brute_auc(rows))
    assert abs(metrics.roc_auc_binned(df).first().roc_auc_est - brute_auc(rows)) <= 0.005


def test_degenerate_inputs(spark):
    same = spark.createDataFrame([(0.3, 1), (0.3, 0), (0.3, 0)], "score double, label long")
    assert metrics.roc_auc(same).first().roc_auc == 0.5
    one = spark.createDataFrame([(0.3, 1), (0.5, 1)], "score double, label long")
    assert metrics.roc_auc(one).first().roc_auc is None


@pytest.mark.parametrize("name,key", [("roc_auc", "n_pos"), ("average_precision", "n_pos"),
                                      ("precision_recall_curve", "threshold")])
def test_matches_expected_sql(spark, odd, name, key):
    got = to_pandas(getattr(plans, name)(spark, odd))
    want = duck(odd).execute(expected_sql(name)).df()
    assert_same(got, want, [key])


def test_error_cost_rows_add_up(spark, odd):
    rows = plans.error_cost_by_threshold(spark, odd).collect()
    assert [r.threshold for r in rows] == plans.THRESHOLDS
    totals = {r.tp + r.fp + r.tn + r.fn for r in rows}
    assert len(totals) == 1
    assert all(r.total_cost == r.fp + 5 * r.fn for r in rows)
