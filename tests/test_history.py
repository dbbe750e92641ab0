"""Credits on past days and changes between deliveries, against the expected-result SQL.  Small tables are made up."""

import pytest

from lendlake.operators import changes, credit_history
from lendlake.plans import history
from lendlake.plans.sql import expected_sql
from tests.helpers import assert_same, duck, to_pandas


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,key", [(history.bureau_status_at_application, "sk_id_prev"),
                                     (history.peak_open_credits, "sk_id_curr")])
def test_matches_expected_sql(spark, data_root, folder, job, key):
    got = to_pandas(job(spark, f"{data_root}/{folder}"))
    want = duck(f"{data_root}/{folder}").execute(expected_sql(job.__name__)).df()
    assert len(got)
    assert_same(got, want, [key])


def test_status_counts_from_the_last_day_of_a_month(spark):
    applications = spark.createDataFrame([(1, 7, -60), (2, 7, -61), (3, 7, -1), (4, 7, None), (5, 8, 0)],
                                         "sk_id_prev long, sk_id_curr long, days_decision long")
    bureau = spark.createDataFrame([(7, 70), (7, 71)], "sk_id_curr long, sk_id_bureau long")
    balance = spark.createDataFrame(
        [(70, -2, "3 "), (70, -2, "1"), (70, -1, "C"), (71, -1, "X"), (71, -1, "0"), (71, 0, "5"), (99, -2, "5")],
        "sk_id_bureau long, months_balance long, status string")
    got = credit_history.status_at_application(applications, bureau, balance)
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 1, 3), (2, 0, 0, None), (3, 2, 0, 0), (4, None, None, None), (5, 0, 0, None)]


def test_status_sends_no_table_through_the_driver(spark):
    ids = spark.range(5)
    applications = ids.selectExpr("id AS sk_id_prev", "id AS sk_id_curr", "-id AS days_decision")
    bureau = ids.selectExpr("id AS sk_id_curr", "id AS sk_id_bureau")
    balance = ids.selectExpr("id AS sk_id_bureau", "-id AS months_balance", "'1' AS status")
    found = credit_history.status_at_application(applications, bureau, balance)
    assert len(found.collect()) == 5
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_peaks_meet_on_shared_days(spark):
    nan = float("nan")
    bureau = spark.createDataFrame(
        [(1, -9, -5.0, 10.0), (1, -5, -7.0, None), (1, -4, nan, 30.5), (1, None, None, 99.0), (2, None, 1.0, 1.0),
         (3, -2, None, nan), (4, -8, -8.0, 0.1), (4, -8, -8.0, 0.2), (4, -3, -3.0, 0.3)],
        "sk_id_curr long, days_credit long, days_enddate_fact double, amt_credit_sum double")
    got = sorted(map(tuple, credit_history.peak_open_credits(bureau).collect()))
    assert got == [(1, 3, 2, -5, 30.5), (3, 1, 1, -2, 0.0), (4, 3, 2, -8, 0.3)]


def test_changed_rows_equal_a_full_comparison(spark):
    nan = float("nan")
    old = {k: (k, "a", 1.0, None) for k in range(-30, 400)}
    new = dict(old)
    for k in (-30, 5, 399):
        del new[k]
    del old[7], old[8]
    new |= {20: (20, "A", 1.0, None), 21: (21, None, nan, 1.0), 22: (22, "a", None, 1.0), 23: (23, "a", nan, None)}
    old |= {22: (22, "a", 1.0, None), 23: (23, "a", nan, None), 24: (24, "a", None, 1.0)}
    table = lambda rows: spark.createDataFrame([*rows.values()], "leaf long, old string, x double, y double")

    def plain(a, b):
        same = lambda v, w: v == w or (v is not None and w is not None and v != v and w != w)
        for k in {*a, *b}:
            names = tuple(n for n, v, w in zip(("leaf", "old", "x", "y"), a.get(k, ()), b.get(k, ())) if not same(v, w))
            if k not in a or k not in b or names:
                yield k, "added" if k not in a else "removed" if k not in b else "changed", names

    for a, b in ((old, new), (new, old), (old, old)):
        got = changes.changed_rows(table(a), table(b), "leaf", keys_per_range=10).collect()
        assert sorted((r.leaf, r.change, tuple(r.changed_columns)) for r in got) == sorted(plain(a, b))
    with pytest.raises(ValueError, match="'x'"):
        changes.changed_rows(table(old), table(new).drop("x"), "leaf")
