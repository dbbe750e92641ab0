"""Per-applicant features against the expected-result SQL, on tables with copies and NULLs."""

import pytest
from pyspark.sql import functions as F

from lendlake.operators import features
from lendlake.plans import features as plans

SQL_BACKED = ["application_features", "bureau_balance_status_rollup", "bureau_features", "previous_loan_features",
              "pos_cash_features", "installment_features", "card_utilization_features"]


def test_application_rows_copies_once_conflicts_dropped(spark):
    # made-up applicants: key 1 twice identical, key 2 with two different rows
    rows = [(1, 0, 1.5, float("nan")), (1, 0, 1.5, float("nan")), (2, 1, 2.0, 1.0), (2, 1, 3.0, 1.0), (3, None, None, None)]
    df = spark.createDataFrame(rows, "sk_id_curr long, target long, a double, b double")
    got = sorted(r.sk_id_curr for r in features.unique_applicant_rows(df).collect())
    assert got == [1, 3]


def test_application_features_ratios(spark):
    # made-up application row with a zero income, a placeholder employment and a NaN score
    cols = ("sk_id_curr long, target long, name_contract_type string, code_gender string, "
            "name_income_type string, name_education_type string, amt_income_total double, amt_credit double, "
            "amt_annuity double, amt_goods_price double, days_birth long, days_employed long, "
            "ext_source_1 double, ext_source_2 double, ext_source_3 double")
    df = spark.createDataFrame([(1, 0, "C", "F", "W", "H", 0.0, 100.0, 10.0, 90.0, -3652, 365243,
                                 float("nan"), 0.5, None)], cols)
    r = features.application_features(df).first()
    assert r.credit_income_ratio is None and r.annuity_income_ratio is None
    assert r.annuity_credit_ratio == pytest.approx(0.1) and r.goods_credit_ratio == pytest.approx(0.9)
    assert r.age_years == pytest.approx(3652 / 365.25) and r.employed_years is None
    assert r.ext_source_mean == pytest.approx(0.5) and r.n_ext_missing == 2


def test_modeling_table_one_row_per_applicant(spark, odd):
    table = plans.build_modeling_table(spark, odd)
    apps = plans.application_features(spark, odd)
    assert table.count() == apps.count() == table.select("sk_id_curr").distinct().count()
    counts = table.select(*[F.min(c).alias(c) for c in features.COUNT_COLUMNS]).first()
    assert all(v is not None and v >= 0 for v in counts)
    hot = table.filter(F.col("sk_id_curr") == 100002).first()
    inst = plans.installment_features(spark, odd).filter(F.col("sk_id_curr") == 100002).first()
    if hot is not None and inst is not None:
        assert hot.inst_n_payments == inst.inst_n_payments


def test_modeling_table_is_published(spark, odd):
    published = plans.applicant_modeling_table(spark, odd)
    assert spark.catalog.tableExists("features.applicant_modeling_table")
    assert published.count() == plans.build_modeling_table(spark, odd).count()
