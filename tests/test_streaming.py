"""Streaming jobs: exact results, restarts and replays."""

import pytest
from pyspark.sql import functions as F
from lendlake.session import scratch_dir
from lendlake.streaming import intake_load, intake_scores
from lendlake.streaming.intake_load import batch_report, chunked_stream_load
from lendlake.streaming.intake_scores import score_intake_stream, score_records
from lendlake.streaming.loaded_keys import LoadedKeys
from lendlake.operators.loading import first_acceptable_per_key
from lendlake.sources import intake


def _land_payments(spark, odd, landing, parts):
    rows = spark.read.parquet(f"{odd}/installments_payments.parquet")
    pieces = rows.randomSplit([1.0] * parts, seed=3)
    for i, p in enumerate(pieces):
        p.coalesce(1).write.parquet(f"{landing}/c{i:03d}")
    return rows


def _land_intake(spark, data_dir, landing):
    lines = spark.read.parquet(f"{data_dir}/intake_lines.parquet")
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    for i, n in enumerate(names):
        lines.filter(F.col("file_name") == n).coalesce(1).write.parquet(f"{landing}/f{i:04d}")
    return lines


def test_chunked_load_matches_batch_rules_and_reruns_add_nothing(spark, odd):
    run = scratch_dir(spark, "test-chunked")
    lines = _land_intake(spark, odd, f"{run}/landing")
    loaded = chunked_stream_load(spark, f"{run}/landing", f"{run}/ckpt", f"{run}/table", f"{run}/rejects")
    expected = first_acceptable_per_key(intake.typed_records(lines)).filter("loaded")
    assert loaded.count() == expected.count()
    assert loaded.select("sk_id_curr").subtract(expected.select("sk_id_curr")).count() == 0
    rejected = spark.read.parquet(f"{run}/rejects").count()
    assert loaded.count() + rejected == lines.filter("line_no > 1").count()
    report = batch_report(spark, f"{run}/rejects").collect()
    assert sum(r.n_rows for r in report) == loaded.count()
    assert sum(r.n_rows + r.n_rejected for r in report) == lines.filter("line_no > 1").count()
    again = chunked_stream_load(spark, f"{run}/landing", f"{run}/ckpt", f"{run}/table", f"{run}/rejects")
    assert again.count() == loaded.count()


def test_score_stream_keeps_latest_record(spark, odd):
    run = scratch_dir(spark, "test-scores")
    lines = _land_intake(spark, odd, f"{run}/landing")
    scores = score_intake_stream(spark, f"{run}/landing", f"{run}/ckpt", f"{run}/table")
    latest = {}
    for r in sorted(score_records(lines).collect(), key=lambda r: (r.source_file, r.line_no)):
        latest[r.sk_id_curr] = tuple(r)
    assert sorted(map(tuple, scores.collect())) == sorted(latest.values())


def test_loaded_keys_are_found_exactly_even_by_a_full_filter(spark):
    keys = lambda *found: spark.createDataFrame([(k,) for k in found], "k long")
    for bitmaps in (1, 64):  # a single bitmap is full after the first batch
        stored = LoadedKeys(spark, scratch_dir(spark, "test-loaded-keys"), "k", bitmaps, groups=4)
        assert stored.seen(keys(1, 2), before=0) is None
        stored.add(spark.range(0, 40_000, 2).withColumnRenamed("id", "k"), 0)
        stored.add(keys(1, 3, None), 1)
        stored.add(keys(1, 3, None), 1)  # a replay
        asked = keys(0, 1, 3, 5, 38_000, 38_001, None, 0)
        assert sorted(r.k for r in stored.seen(asked, before=2).collect()) == [0, 1, 3, 38_000]
        assert sorted(r.k for r in stored.seen(asked, before=1).collect()) == [0, 38_000]


def test_chunked_load_rejects_keys_of_earlier_files(spark):
    run = scratch_dir(spark, "test-repeated-keys")
    # Made up for the test: the second file repeats a key of the first.
    files = [["7,0", "8,1"], ["8,0", "9,1", "9,0"]]
    for i, records in enumerate(files):
        lines = [(f"f{i}.csv", n, line) for n, line in enumerate(["SK_ID_CURR,TARGET", *records], 1)]
        spark.createDataFrame(lines, "file_name string, line_no long, line string").coalesce(1).write.parquet(
            f"{run}/landing/f{i}")
        loaded = chunked_stream_load(spark, f"{run}/landing", f"{run}/ckpt", f"{run}/table", f"{run}/rejects")
    assert sorted((r.sk_id_curr, r.target, r.source_file) for r in loaded.collect()) == [
        (7, 0, "f0.csv"), (8, 1, "f0.csv"), (9, 1, "f1.csv")]
    rejects = spark.read.parquet(f"{run}/rejects").collect()
    assert sorted((r.line_no, tuple(r.reasons)) for r in rejects) == [(2, ("duplicate_key",)), (4, ("duplicate_key",))]


def test_lines_of_one_file_are_parsed_by_all_cores(spark, monkeypatch):
    tasks = []
    for module, name in ((intake_load.intake, "split_records"), (intake_scores, "score_records")):
        usual = getattr(module, name)
        monkeypatch.setattr(module, name, lambda lines, *more, usual=usual: tasks.append(lines.rdd.getNumPartitions()) or usual(lines, *more))
    run = scratch_dir(spark, "test-one-file")
    header = "SK_ID_CURR,TARGET,EXT_SOURCE_1,EXT_SOURCE_2,EXT_SOURCE_3,AMT_CREDIT,AMT_INCOME_TOTAL"
    lines = [("f.csv", n, f"{n},0,0.5,,,2,1" if n > 1 else header) for n in range(1, 100)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").coalesce(1).write.parquet(f"{run}/landing")
    loaded = chunked_stream_load(spark, f"{run}/landing", f"{run}/ckpt", f"{run}/table", f"{run}/rejects")
    scores = score_intake_stream(spark, f"{run}/landing", f"{run}/ckpt-scores", f"{run}/scores")
    assert loaded.count() == scores.count() == 98
    assert set(tasks) == {spark.sparkContext.defaultParallelism}


def test_many_files_load_in_few_micro_batches_with_a_number_each(spark):
    run = scratch_dir(spark, "test-many-files")
    # Made up for the test: every file repeats the last key of the file before it.
    lines = [(f"f{i:02d}.csv", n, line) for i in range(24)
             for n, line in enumerate(["SK_ID_CURR,TARGET", f"{i},0", f"{i + 1},1"], 1)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    df.withColumn("name", F.col("file_name")).repartition("name").write.partitionBy("name").parquet(f"{run}/landing")
    for _ in range(2):
        loaded = chunked_stream_load(spark, f"{run}/landing", f"{run}/ckpt", f"{run}/table", f"{run}/rejects")
        assert sorted(r.sk_id_curr for r in loaded.collect()) == [*range(25)]
        report = batch_report(spark, f"{run}/rejects").collect()
        assert sorted(r.batch for r in report) == [*range(1, 25)] and len({r.source_file for r in report}) == 24
        assert sum(r.n_rejected for r in report) == 23
    assert spark.read.parquet(f"{run}/rejects_batches").select("micro_batch").distinct().count() <= 10
