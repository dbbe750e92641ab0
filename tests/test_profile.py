"""Profiling jobs: hand-built edge cases and the expected-result SQL."""

import pytest

from lendlake.operators import profile
from lendlake.plans import profiling
from lendlake.plans.sql import expected_sql
from tests.helpers import duck, to_pandas


def test_nan_and_null_are_both_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None), (2.0, " ")], "x double, s string")
    got = {r.column_name: r.null_fraction for r in profile.null_fraction(df).collect()}
    assert got == {"x": 0.5, "s": 0.25}


def test_empty_table_gives_null_fractions(spark):
    df = spark.createDataFrame([], "x double, s string")
    assert profile.table_shape(df).first().asDict() == {"n_rows": 0, "n_columns": 2}
    assert [r.null_fraction for r in profile.null_fraction(df).collect()] == [None, None]


def test_missingness_quartiles_interpolate(spark):
    fr = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate([0.0, 0.1, 0.5, 1.0])],
                               "column_name string, null_fraction double")
    r = profile.missingness_summary(fr).first()
    assert (r.p25, r.p50, r.p75) == pytest.approx((0.075, 0.3, 0.625))
    assert r.n_columns == 4 and r.n_with_missing == 3


def test_cardinality_compares_numbers_by_value(spark):
    df = spark.createDataFrame([(0.0, "A"), (-0.0, "a"), (float("nan"), "a "), (1.0, None)], "x double, s string")
    got = {r.column_name: r.n_distinct for r in profile.column_cardinality(df).collect()}
    assert got == {"x": 2, "s": 3}


def test_top_missing_ties_by_name(spark):
    df = spark.createDataFrame([(None, None, 1)], "b int, a int, c int")
    got = [(r.rank, r.column_name) for r in profile.top_missing_columns(profile.null_fraction(df), 2).collect()]
    assert got == [(1, "a"), (2, "b")]


def test_type_histogram_on_application_layout(spark, sf001):
    got = [(r.kind, r.n_columns) for r in profiling.type_histogram(spark, sf001).collect()]
    assert got == [("float64", 65), ("int64", 41), ("object", 16)]


def test_text_columns_match_expected_sql(spark, odd):
    got = to_pandas(profiling.select_text_columns(spark, odd)).fillna("<null>")
    want = duck(odd).execute(expected_sql("select_text_columns")).df().fillna("<null>")
    assert list(got.columns) == list(want.columns)
    assert sorted(map(tuple, got.to_numpy().tolist())) == sorted(map(tuple, want.to_numpy().tolist()))


def test_report_agrees_with_single_queries(spark, odd):
    report = {(r.report, r.item): r.value for r in profiling.application_profile_report(spark, odd).collect()}
    for r in profiling.null_fraction_per_column(spark, odd).collect():
        assert report[("null_fraction", r.column_name)] == pytest.approx(r.null_fraction)
    for r in profiling.max_text_length(spark, odd).collect():
        assert report[("max_len", r.column_name)] == r.max_len
    summary = profiling.missingness_summary(spark, odd).first().asDict()
    for k, v in summary.items():
        assert report[("missingness", k)] == pytest.approx(v)


def test_quantiles_within_rank_error(spark, odd):
    apps = spark.read.parquet(f"{odd}/application_train.parquet")
    est = {r.column_name: r for r in profile.numeric_quantiles_approx(apps).collect()}
    pdf = apps.toPandas()
    assert len(est) == 106
    for col, r in est.items():
        values = pdf[col].astype(float).dropna().sort_values().to_numpy()
        n = len(values)
        assert r.n == n
        for q, name in ((0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = getattr(r, name)
            if n == 0:
                assert v is None
                continue
            assert v in values
            lo, hi = (values < v).sum(), (values <= v).sum()
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (col, name)
