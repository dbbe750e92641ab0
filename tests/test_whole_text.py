"""Deliveries keep all their text: long fields, odd lines, outer spaces, large numbers.  All rows are made up."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendlake.functions.csvline import split_fields
from lendlake.operators import loading, metrics
from lendlake.plans import loading as plans
from lendlake.session import scratch_dir
from lendlake.sources import csv_files, lake
from lendlake.streaming.intake_load import batch_report, chunked_stream_load


def test_a_long_quoted_field_is_split(spark):
    long = 'a,""' * 25_000
    fields = spark.createDataFrame([(f'1,"{long}",x',)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert fields == ["1", long.replace('""', '"'), "x"]


def _csv(spark, text):
    path = scratch_dir(spark, "test-csv")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    return path


def test_malformed_lines_and_outer_spaces_are_kept(spark):
    path = _csv(spark, "SK_ID_CURR,NAME\n1, a \n2,b,EXTRA\n3\n4,")
    rows = {r.sk_id_curr: (r.name, r.malformed_line) for r in loading.read_csv_text(spark, path).collect()}
    assert rows == {"1": (" a ", None), "2": ("b", "2,b,EXTRA"), "3": (None, "3"), "4": (None, None)}
    with pytest.raises(Exception, match="MALFORMED"):
        csv_files.csv_scan(spark, path).collect()


def test_malformed_lines_stop_a_refresh(spark):
    spec = [loading.StagingColumn(1, "sk_id_curr", "bigint", False), loading.StagingColumn(2, "name", "string", True)]
    lake.ensure_layers(spark)
    bad = loading.full_refresh_from_csv(spark, _csv(spark, "SK_ID_CURR,NAME\n1,a\n2,b,c"), spec, table="small", label=None)
    assert bad.first().asDict() == {"n_records": 2, "n_null_keys": 0, "n_repeated_keys": 0,
                                    "n_constraint_violations": 1, "passed": False, "n_rows_written": 0}
    good = loading.full_refresh_from_csv(spark, _csv(spark, "SK_ID_CURR,NAME\n1,a\n2, b"), spec, table="small", label=None)
    assert good.first().n_rows_written == 2


def test_a_number_that_does_not_fit_is_an_error(spark):
    spec = [loading.StagingColumn(1, "x", "decimal(14,3)", True)]
    fits = loading.conform_typed(spark.createDataFrame([(1.0005,), (float("nan"),)], "x double"), spec)
    assert [str(r.x) for r in fits.collect()] == ["1.001", "None"]
    with pytest.raises(PySparkException):
        loading.conform_typed(spark.createDataFrame([(1e15,)], "x double"), spec).collect()


def test_ranking_metrics_do_not_rest_on_a_reused_shuffle(spark):
    n = 60_000
    rows = spark.range(n).select((F.col("id") / n).alias("s"), ((F.xxhash64("id") % 100).cast("int") < F.col("id") * 100 / n)
                                 .cast("int").alias("y"))
    pairs = sorted((r.s, r.y) for r in rows.collect())
    below = wins = 0
    for _, y in pairs:
        wins += below * y
        below += 1 - y
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = metrics.roc_auc(metrics.labelled_scores(rows, F.col("s"), F.col("y")), 8).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got.roc_auc == pytest.approx(wins / below / (n - below), abs=1e-12)


def _delivery(spark, header, files):
    landing = scratch_dir(spark, "test-landing")
    for name, lines in files.items():
        rows = [(name, i + 1, line) for i, line in enumerate([header, *lines])]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1).write.parquet(f"{landing}/{name}")
    return landing


@pytest.mark.parametrize("files, loaded", [
    ({"a": ["1,0", "2,1"], "b": ["3,0"]}, 3),  # no rejects
    ({"a": [",0"], "b": ["3,0"]}, 1),  # only rejects first
    ({"a": [], "b": ["3,0"], "c": []}, 1),  # files with a header alone
    ({"a": [",0"]}, 0)])
def test_chunked_load_takes_every_valid_delivery(spark, files, loaded):
    run = scratch_dir(spark, "test-chunks")
    landing = _delivery(spark, "SK_ID_CURR,TARGET", files)
    rows = chunked_stream_load(spark, landing, f"{run}/checkpoint", f"{run}/table", f"{run}/rejects")
    assert rows.count() == loaded and "source_file" in rows.columns
    report = {r.source_file: r.n_rows + r.n_rejected for r in batch_report(spark, f"{run}/rejects").collect()}
    assert report == {name: len(lines) for name, lines in files.items()}


def test_a_failed_trial_load_leaves_the_scratch_table(spark):
    lake.replace_table(spark.createDataFrame([(7,)], "sk_id_curr long"), "staging", "application_smoke")
    root = scratch_dir(spark, "test-trial")
    spark.createDataFrame([("a", 1, "SK_ID_CURR,TARGET"), ("a", 2, ",0")], "file_name string, line_no long, line string"
                          ).write.parquet(f"{root}/intake_lines.parquet")
    assert not plans.application_smoke_load(spark, root).first().passed
    assert spark.table("staging.application_smoke").first()[0] == 7
