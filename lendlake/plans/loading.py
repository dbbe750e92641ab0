"""Staging, refresh and clean-layer jobs.

Layers are catalog databases (``staging``, ``clean``, ``features``); every
table write goes through the versioned store in ``lendlake.sources.lake``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.conform import DECIMAL_TYPE, round_half_even_2
from lendlake.operators import loading
from lendlake.operators.checks import check_unique_key
from lendlake.plans.intake import FIRST_LOAD_COLUMNS, stage_text
from lendlake.session import ensure_checkpoint_dir
from lendlake.sources import intake, lake
from lendlake.sources.tables import INTAKE, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INTAKE)


# --------------------------------------------------------------------------
# Typed staging table and layers
# --------------------------------------------------------------------------

def create_and_promote_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed applications table, create the layers, move it into staging.

    The table is created (empty) in the default layer, copied into staging,
    the copy's row count checked against the source, then the default-layer
    table is dropped.  Returns one row per column of the moved table, as the
    catalog has it, with its row count.  Its first five rows are in
    ``staging.application_train_preview``.
    """
    apps = read_table(spark, data_dir, "application_train")
    spec = loading.staging_spec(apps.schema)
    lake.ensure_layers(spark)
    if spark.catalog.tableExists("default.application_train"):
        raise ValueError("default.application_train already exists; move or drop it before creating it again")
    path = lake.new_version_path(spark, "default", "application_train")
    spark.sql(f"CREATE TABLE default.application_train ({loading.spec_ddl(spec)}) USING parquet LOCATION '{path}'")
    lake.promote(spark, "application_train", "default", "staging")
    if spark.catalog.tableExists("default.application_train"):
        raise RuntimeError("application_train is still in the default layer after the move")
    moved = spark.table("staging.application_train")
    lake.replace_table(lake.preview_rows(spark, "staging", "application_train", 5, ["sk_id_curr"]),
                       "staging", "application_train_preview")
    required = {c.name for c in spec if not c.nullable}
    stored = [loading.StagingColumn(i + 1, f.name, f.dataType.simpleString(), f.name not in required)
              for i, f in enumerate(moved.schema)]
    return loading.spec_frame(spark, stored).withColumn("n_rows", F.lit(moved.count()).cast("bigint"))


# --------------------------------------------------------------------------
# Refreshes from the delivered intake files
# --------------------------------------------------------------------------

CONSTRAINT_REASONS = ("null_target", "text_too_long", "bad_value")


def _violates(reasons_col) -> F.Column:
    return F.exists(reasons_col, lambda r: F.split(r, ":")[0].isin(*CONSTRAINT_REASONS))


def application_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload staging.application_intake only when every key and value check passes."""
    lines = _lines(spark, data_dir)
    header = intake.header_columns(lines)
    typed = intake.typed_records(lines, materialize=True)
    columns = [h.lower() for h in header]
    well = F.col("is_malformed") == F.lit(False)
    per_key = typed.groupBy(F.col("sk_id_curr").alias("__k"), F.col("is_malformed").alias("__m")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(_violates(F.col("reasons"))).alias("v"))
    report = per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("__m"), F.col("c"))), F.lit(0)).cast("bigint").alias("n_malformed"),
        F.coalesce(F.sum(F.when(~F.col("__m") & F.col("__k").isNull(), F.col("c"))), F.lit(0))
        .cast("bigint").alias("n_null_keys"),
        F.count_if(~F.col("__m") & F.col("__k").isNotNull() & (F.col("c") >= 2)).alias("n_repeated_keys"),
        F.coalesce(F.sum(F.when(~F.col("__m"), F.col("v"))), F.lit(0)).cast("bigint").alias("n_constraint_violations"),
    ).first()
    passed = (report["n_malformed"] == 0 and report["n_null_keys"] == 0
              and report["n_repeated_keys"] == 0 and report["n_constraint_violations"] == 0)
    written = 0
    if passed:
        good = typed.filter(well)
        table = lake.replace_table(good.select(*columns), "staging", "application_intake")
        written = table.count()
        per_file = good.groupBy(F.col("file_name").alias("source_file")).agg(F.count(F.lit(1)).alias("n_rows"))
        lake.replace_table(per_file, "staging", "application_intake_files")
    return spark.createDataFrame(
        [(report["n_records"], report["n_malformed"], report["n_null_keys"], report["n_repeated_keys"],
          report["n_constraint_violations"], passed, written)],
        "n_records bigint, n_malformed bigint, n_null_keys bigint, n_repeated_keys bigint, "
        "n_constraint_violations bigint, passed boolean, n_rows_written bigint")


def application_smoke_load(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Trial-load the first n records into an empty scratch table; never raises.

    The scratch table keeps its rows unless all checks pass.
    """
    schema = "passed boolean, n_rows bigint, error string"
    try:
        lines = _lines(spark, data_dir)
        header = intake.header_columns(lines)
        records = (intake.split_records(lines, header).filter(~F.col("is_malformed"))
                   .orderBy("file_name", "line_no").limit(n))
        typed = intake.typed_with_reasons(records, header)
        columns = [h.lower() for h in header]
        checks = typed.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("sk_id_curr").isNull()).alias("null_keys"),
            (F.count("sk_id_curr") - F.count_distinct("sk_id_curr")).alias("repeats"),
            F.count_if(F.exists("reasons", lambda r: F.split(r, ":")[0] != "null_key")).alias("bad"),
        ).first()
        problems = []
        if checks["null_keys"]:
            problems.append(f"{checks['null_keys']} records without a key")
        if checks["repeats"]:
            problems.append(f"{checks['repeats']} repeated keys")
        if checks["bad"]:
            problems.append(f"{checks['bad']} records breaking a column constraint")
        if problems:
            return spark.createDataFrame([(False, 0, "; ".join(problems))], schema)
        scratch = lake.create_empty_table(
            spark, "staging", "application_smoke",
            ", ".join(f"`{c}` {intake.staging_type(c)}" for c in columns))
        typed.select(*scratch.columns).write.insertInto("staging.application_smoke")
        return spark.createDataFrame([(True, checks["n"], None)], schema)
    except Exception as exc:  # the trial load reports every failure instead of raising
        return spark.createDataFrame([(False, 0, f"{type(exc).__name__}: {exc}")], schema)


def application_first_column_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five columns typed and appended to the wide staging table, gated on keys and labels.

    Returns the five typed columns.  The append into
    ``staging.application_train`` (the 122-column layout, other columns
    NULL) happens only when every key and label is present and no key repeats
    or is already stored; the outcome is recorded in
    ``staging.application_first_load_report``.
    """
    raw = intake.read_typed(_lines(spark, data_dir), FIRST_LOAD_COLUMNS)
    rows = raw.select(
        F.col("sk_id_curr").cast("bigint").alias("sk_id_curr"),
        F.col("target").cast("smallint").alias("target"),
        round_half_even_2(F.col("amt_income_total").cast("double")).cast(DECIMAL_TYPE).alias("amt_income_total"),
        F.col("name_contract_type").cast("string").alias("name_contract_type"),
        F.col("code_gender").cast("string").alias("code_gender"))
    # Checked, counted, appended and returned: parse the delivery only once.
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    wide_spec = loading.staging_spec(read_table(spark, data_dir, "application_train").schema)
    if lake.table_exists(spark, "staging", "application_train"):
        wide = spark.table("staging.application_train")
    else:
        wide = lake.create_empty_table(spark, "staging", "application_train", loading.spec_ddl(wide_spec))
    keys = check_unique_key(rows, "sk_id_curr", wide).first()
    null_labels = rows.filter(F.col("target").isNull()).count()
    reasons = []
    if keys["n_null"]:
        reasons.append(f"{keys['n_null']} NULL keys")
    if not keys["is_unique"]:
        reasons.append("repeated keys")
    if keys["n_already_stored"]:
        reasons.append(f"{keys['n_already_stored']} keys already stored")
    if null_labels:
        reasons.append(f"{null_labels} NULL labels")
    if not reasons:
        filled = rows.select(*[
            (F.col(c.name) if c.name in rows.columns else F.lit(None)).cast(c.data_type).alias(c.name)
            for c in wide_spec])
        filled.write.insertInto("staging.application_train")
    lake.replace_table(
        spark.createDataFrame([(not reasons, "; ".join(reasons) or None)], "appended boolean, reason string"),
        "staging", "application_first_load_report")
    return rows


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records loaded and rejected per delivered file under the chunked-load rules."""
    lines = _lines(spark, data_dir)
    marked = loading.first_acceptable_per_key(intake.typed_records(lines, materialize=True))
    return loading.batch_audit(marked, lines)


# --------------------------------------------------------------------------
# Clean layers
# --------------------------------------------------------------------------

def clean_typed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged application text typed into clean.applications; failures to clean.application_rejects."""
    lines = _lines(spark, data_dir)
    header = intake.header_columns(lines)
    typed = intake.typed_records(lines, materialize=True)
    columns = [h.lower() for h in header]
    clean, rejects = loading.clean_records(typed, columns)
    lake.replace_table(rejects, "clean", "application_rejects")
    return lake.replace_table(clean.select(*columns), "clean", "applications")


def clean_installments_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments of known loans to clean.installments_payments; orphans quarantined."""
    payments = read_table(spark, data_dir, "installments_payments")
    loans = read_table(spark, data_dir, "previous_application")
    kept, quarantined = loading.split_by_parent(payments, "sk_id_prev", loans)
    q = lake.replace_table(quarantined, "clean", "installments_payments_quarantine")
    clean = lake.replace_table(kept, "clean", "installments_payments")
    n_in = payments.count()
    n_kept, n_q = clean.count(), q.count()
    report = spark.createDataFrame([(n_in, n_kept + n_q, n_in - n_kept - n_q, n_kept, n_q)],
                                   "n_rows bigint, n_distinct bigint, n_copies_removed bigint, "
                                   "n_kept bigint, n_quarantined bigint")
    lake.replace_table(report, "clean", "installments_payments_report")
    return clean


def clean_bureau_balance_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct months of known credits to clean.bureau_balance; orphans quarantined."""
    balance = read_table(spark, data_dir, "bureau_balance")
    credits = read_table(spark, data_dir, "bureau")
    kept, quarantined = loading.split_by_parent(balance, "sk_id_bureau", credits)
    lake.replace_table(quarantined, "clean", "bureau_balance_quarantine")
    return lake.replace_table(kept, "clean", "bureau_balance")


def stage_text_sources(spark: SparkSession, csv_sources: dict[str, str], source_rows: dict[str, DataFrame],
                       intake_lines: DataFrame | None = None) -> DataFrame:
    """Stage delivered CSV file sets as text tables in staging; reconcile counts.

    ``csv_sources`` maps a source name to its CSV folder, ``source_rows`` maps
    it to the table the delivery came from.  Intake lines are staged as
    ``stage_intake_as_text`` does.
    """
    reports = []
    for name, path in csv_sources.items():
        texts = loading.read_csv_text(spark, path)
        staged = lake.replace_table(texts.withColumn("source_file", F.col("_metadata.file_path")),
                                    "staging", f"{name}_text")
        reports.append((name, source_rows[name].count(), staged.count(), len(texts.columns) - 1))
    if intake_lines is not None:
        staged = lake.replace_table(stage_text(intake_lines), "staging", "intake_lines_text")
        n_lines = intake_lines.filter(F.col("line_no") > 1).count()
        reports.append((INTAKE, n_lines, staged.count(), len(staged.columns) - 4))
    out = spark.createDataFrame(reports, "source string, n_rows_source bigint, n_rows_staged bigint, n_columns int")
    return out.withColumn("matched", F.col("n_rows_source") == F.col("n_rows_staged"))


def conform_to_table_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applications table in its staging types: key BIGINT, label SMALLINT,
    integers BIGINT, doubles DECIMAL(14,3) (half away from zero; NaN becomes
    NULL), text unchanged.  A number that does not fit is an error."""
    apps = read_table(spark, data_dir, "application_train")
    return loading.conform_typed(apps, loading.staging_spec(apps.schema))


def rejected_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected intake records per file, reason and column, under the clean-layer rules."""
    lines = _lines(spark, data_dir)
    header = intake.header_columns(lines)
    typed = intake.typed_records(lines, materialize=True)
    _, rejects = loading.clean_records(typed, [h.lower() for h in header])
    reasons = rejects.select("source_file", F.explode("reasons").alias("r"))
    parts = F.split(F.col("r"), ":")
    return (reasons.groupBy("source_file", parts[0].alias("reason"), F.get(parts, 1).alias("column_name"))
            .agg(F.count(F.lit(1)).alias("n_records")))
