"""Staging loads: gating, reruns, clean layers and the intake rules."""

import pytest
from pyspark.sql import functions as F

from lendlake.operators import loading
from lendlake.plans import intake as intake_plans
from lendlake.plans import loading as plans
from lendlake.session import scratch_dir
from lendlake.plans.sql import expected_sql
from lendlake.sources import intake, lake
from tests.helpers import assert_same, duck, to_pandas

SPEC_TABLE = "sk_id_curr long, target long, name string, amt double, cnt long"


def _write_csv(spark, rows, path):
    df = spark.createDataFrame(rows, "SK_ID_CURR string, TARGET string, NAME string, AMT string, CNT string")
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def test_full_refresh_gates_and_keeps_previous_version(spark):
    spec = loading.staging_spec(spark.createDataFrame([], SPEC_TABLE).schema)
    root = scratch_dir(spark, "test-refresh")
    lake.ensure_layers(spark)
    _write_csv(spark, [("1", "0", "a", "0.0185", "1"), ("2", "1", "b", "2.5", "2.0")], f"{root}/good")
    first = loading.full_refresh_from_csv(spark, f"{root}/good", spec, "staging", "t_refresh").first()
    assert first.passed and first.n_rows_written == 2
    again = loading.full_refresh_from_csv(spark, f"{root}/good", spec, "staging", "t_refresh").first()
    assert again.n_rows_written == 2 and spark.table("staging.t_refresh").count() == 2
    amounts = sorted(r.amt for r in spark.table("staging.t_refresh").collect())
    assert [str(a) for a in amounts] == ["0.019", "2.500"]
    # bad delivery: repeated key, NULL label and an over-long text
    _write_csv(spark, [("1", "", "a", "1", "1"), ("1", "0", "x" * 101, "1", "1")], f"{root}/bad")
    failed = loading.full_refresh_from_csv(spark, f"{root}/bad", spec, "staging", "t_refresh").first()
    assert not failed.passed and failed.n_rows_written == 0
    assert failed.n_repeated_keys == 1 and failed.n_constraint_violations == 2
    assert spark.table("staging.t_refresh").count() == 2


def test_intake_rules_cover_every_line(spark, odd):
    lines = spark.read.parquet(f"{odd}/intake_lines.parquet")
    typed = intake.typed_records(lines)
    marked = loading.first_acceptable_per_key(typed)
    n_data = lines.filter("line_no > 1").count()
    assert marked.count() == n_data
    loaded = marked.filter("loaded")
    assert loaded.count() == loaded.select("sk_id_curr").distinct().count()
    audit = loading.batch_audit(marked).collect()
    assert sum(r.n_rows + r.n_rejected for r in audit) == n_data
    assert [r.batch for r in audit] == list(range(1, len(audit) + 1))


def test_clean_layer_law(spark, odd):
    lines = spark.read.parquet(f"{odd}/intake_lines.parquet")
    header = intake.header_columns(lines)
    typed = intake.typed_with_reasons(intake.split_records(lines, header), header)
    clean, rejects = loading.clean_records(typed, [h.lower() for h in header])
    accepted = typed.filter(F.size("reasons") == 0)
    columns = [h.lower() for h in header]
    collapsed = accepted.count() - accepted.select(*columns).distinct().count()
    assert clean.count() + rejects.count() + collapsed == typed.count()
    assert clean.count() == clean.select("sk_id_curr").distinct().count()


def test_stage_text_keeps_malformed_lines(spark, odd):
    lines = spark.read.parquet(f"{odd}/intake_lines.parquet")
    staged = intake_plans.stage_text(lines)
    assert staged.count() == lines.filter("line_no > 1").count()
    bad = staged.filter("is_malformed")
    assert bad.count() > 0 and bad.filter(F.col("raw_line").isNull()).count() == 0


def test_read_columns_rejects_unknown_names(spark, odd):
    with pytest.raises(ValueError):
        intake_plans.read_csv_columns(spark, odd, ["SK_ID_CURR", "NOT_A_COLUMN"])


def test_read_columns_equal_full_read(spark, sf001):
    full = intake_plans.read_application_csv(spark, sf001)
    part = intake_plans.read_csv_columns(spark, sf001)
    assert part.count() == full.count()
    assert part.columns == ["sk_id_curr", "target", "name_contract_type", "code_gender", "amt_income_total"]


def test_smoke_load_never_raises(spark, sf001):
    r = plans.application_smoke_load(spark, sf001).first()
    assert r.passed is not None and (r.passed or r.error)
    broken = plans.application_smoke_load(spark, "/nonexistent-folder").first()
    assert broken.passed is False and broken.error


def test_clean_installments_law(spark, odd):
    clean = plans.clean_installments_layer(spark, odd)
    quarantined = spark.table("clean.installments_payments_quarantine")
    distinct = spark.read.parquet(f"{odd}/installments_payments.parquet").distinct()
    assert clean.count() + quarantined.count() == distinct.count()


def test_conform_to_table_types(spark, odd):
    typed = plans.conform_to_table_types(spark, odd)
    types = dict((f.name, f.dataType.simpleString()) for f in typed.schema.fields)
    assert types["sk_id_curr"] == "bigint" and types["target"] == "smallint"
    assert types["amt_credit"] == "decimal(14,3)" and types["name_contract_type"] == "string"
    raw = spark.read.parquet(f"{odd}/application_train.parquet")
    assert typed.count() == raw.count()
    nan_rows = raw.filter(F.isnan("amt_annuity")).count()
    null_after = typed.filter(F.col("amt_annuity").isNull()).count()
    assert null_after == raw.filter(F.col("amt_annuity").isNull()).count() + nan_rows


def test_rejected_records_report_counts_rejects(spark, odd):
    report = plans.rejected_records_report(spark, odd)
    lines = spark.read.parquet(f"{odd}/intake_lines.parquet")
    header = intake.header_columns(lines)
    typed = intake.typed_records(lines)
    _, rejects = loading.clean_records(typed, [h.lower() for h in header])
    n_reasons = rejects.select(F.explode("reasons")).count()
    assert report.agg(F.sum("n_records")).first()[0] == n_reasons
    assert {r.reason for r in report.collect()} <= {"malformed", "null_key", "null_target", "text_too_long",
                                                    "bad_value", "duplicate_key"}


def _small_delivery(spark, sf001, root):
    """A delivery of the header and two well-formed records of one file (a made-up subset)."""
    lines = spark.read.parquet(f"{sf001}/intake_lines.parquet")
    first = lines.agg(F.min("file_name")).first()[0]
    subset = lines.filter((F.col("file_name") == first) & (F.col("line_no") <= 3))
    subset.coalesce(1).write.parquet(f"{root}/intake_lines.parquet")
    spark.read.parquet(f"{sf001}/application_train.parquet").write.parquet(f"{root}/application_train.parquet")


def test_first_column_load_appends_once(spark, sf001):
    root = scratch_dir(spark, "test-first-load")
    _small_delivery(spark, sf001, root)
    if lake.table_exists(spark, "staging", "application_train"):
        spark.sql("DROP TABLE staging.application_train")
    rows = plans.application_first_column_load(spark, root)
    assert rows.count() == 2
    assert spark.table("staging.application_first_load_report").first().appended
    wide = spark.table("staging.application_train")
    assert wide.count() == 2 and len(wide.columns) == 122
    assert wide.filter(F.col("amt_credit").isNotNull()).count() == 0
    plans.application_first_column_load(spark, root)
    report = spark.table("staging.application_first_load_report").first()
    assert not report.appended and "already stored" in report.reason
    assert spark.table("staging.application_train").count() == 2


def test_smoke_load_keeps_rows_on_success(spark, sf001):
    root = scratch_dir(spark, "test-smoke")
    _small_delivery(spark, sf001, root)
    r = plans.application_smoke_load(spark, root).first()
    assert r.passed and r.n_rows == 2 and r.error is None
    assert spark.table("staging.application_smoke").count() == 2


@pytest.mark.parametrize("name", ["clean_installments_layer", "clean_bureau_balance_layer",
                                  "create_and_promote_staging_table"])
def test_matches_expected_sql(spark, odd, name):
    got = to_pandas(getattr(plans, name)(spark, odd))
    want = duck(odd).execute(expected_sql(name)).df()
    assert_same(got, want, list(got.columns))
