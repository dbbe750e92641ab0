"""Staging types, types that differ between files, and estimated cardinalities."""

from collections import defaultdict

from lendlake.plans import intake, profiling


def test_staging_types_follow_kinds(spark):
    kinds = spark.createDataFrame(
        [(1, "sk_id_curr", "int64"), (2, "target", "float64"), (3, "cnt", "int64"), (4, "amt", "float64"), (5, "name", "object")],
        "ordinal int, column_name string, kind string")
    got = {r.column_name: (r.sql_type, r.nullable, r.is_key) for r in intake.derive_schema(kinds).collect()}
    assert got == {"sk_id_curr": ("BIGINT", False, True), "target": ("SMALLINT", False, False),
                   "cnt": ("BIGINT", True, False), "amt": ("NUMERIC(14,3)", True, False), "name": ("VARCHAR(100)", True, False)}


def test_type_drift_names_columns_whose_kind_differs(spark, tmp_path):
    header = "SK_ID_CURR,TARGET,CNT,NAME"
    files = {"a.csv": ["1,0,1,x", "2,1,2,y"], "b.csv": ["3,0,1.5,x", "4,1,,y"], "c.csv": ["5,0,many,7", "6,1,2,8"]}
    lines = [(name, i, line) for name, rows in files.items() for i, line in enumerate([header, *rows], 1)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/intake_lines.parquet")
    got = {r.column_name: (r.n_files, r.kinds) for r in intake.batch_type_drift(spark, str(tmp_path)).collect()}
    assert got == {"cnt": (3, ["float64", "int64", "object"]), "name": (3, ["int64", "object"])}


def test_estimated_cardinality_is_near_the_exact_one(spark, odd):
    estimates = defaultdict(dict)
    for r in profiling.column_cardinality_approx(spark, odd).collect():
        estimates[r.table_name][r.column_name] = r.n_distinct_est
    for r in profiling.column_cardinality(spark, odd).collect():
        found = estimates["application_train"].get(r.column_name, 0)
        assert abs(found - r.n_distinct) <= max(1, 0.1 * r.n_distinct), r.column_name
