"""Delivered CSV lines: the Spark parsing and typing against Python's csv module."""

import csv
import re

from lendlake.functions.missing import MISSING_TOKENS
from lendlake.plans import intake as plans
from lendlake.sources import intake

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_records(spark, data_dir):
    """(file, line_no) -> fields for every data line, parsed by the csv module."""
    rows = spark.read.parquet(f"{data_dir}/intake_lines.parquet").collect()
    header = next(csv.reader([next(r.line for r in rows if r.line_no == 1)]))
    records = {(r.file_name, r.line_no): next(csv.reader([r.line]), [""])
               for r in rows if r.line_no > 1}
    return header, records


def python_kind(values):
    present = [v for v in values if v is not None]
    if len(present) == len(values) and all(INTEGER.fullmatch(v) for v in present):
        return "int64"
    if all(DECIMAL.fullmatch(v) for v in present):
        return "float64"
    return "object"


def test_fields_and_malformed_flags(spark, odd):
    header, records = python_records(spark, odd)
    staged = plans.stage_intake_as_text(spark, odd).collect()
    assert len(staged) == len(records)
    columns = [h.lower() for h in header]
    for row in staged:
        fields = records[(row.source_file, row.line_no)]
        assert row.is_malformed == (len(fields) != len(header))
        if not row.is_malformed:
            assert [row[c] for c in columns] == fields


def test_types_match_python_rules(spark, odd):
    header, records = python_records(spark, odd)
    good = [f for f in records.values() if len(f) == len(header)]
    columns = [h.lower() for h in header]
    expected = {}
    for i, c in enumerate(columns):
        values = [None if f[i] in MISSING_TOKENS else f[i] for f in good]
        expected[c] = python_kind(values)
    got = {r.column_name: r.kind for r in plans.infer_column_types(spark, odd).collect()}
    assert got == expected
    typed = plans.read_application_csv(spark, odd)
    assert typed.count() == len(good)
    spark_type = {"int64": "bigint", "float64": "double", "object": "string"}
    assert dict(typed.dtypes) == {c: spark_type[k] for c, k in expected.items()}


def test_first_rows_are_the_first_well_formed_records(spark, odd):
    header, records = python_records(spark, odd)
    ordered = [k for k in sorted(records) if len(records[k]) == len(header)][:100]
    first = intake.first_records(spark.read.parquet(f"{odd}/intake_lines.parquet"), 100)
    assert [(r.file_name, r.line_no) for r in first.orderBy("file_name", "line_no").collect()] == ordered


def python_typed(field, staging):
    """(value, fits) for one field under a staging type, by plain Python rules."""
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
    if field is None:
        return None, True
    if staging == "string":
        return field, len(field) <= 100
    if not DECIMAL.fullmatch(field):
        return None, False
    try:
        number = Decimal(field)
    except InvalidOperation:
        return None, False
    if staging in ("bigint", "smallint"):
        low, high = (-2 ** 63, 2 ** 63 - 1) if staging == "bigint" else (-32768, 32767)
        if number != number.to_integral_value() or not low <= number <= high:
            return None, False
        return int(number), True
    rounded = number.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return (rounded, True) if abs(rounded) < Decimal(10) ** 11 else (None, False)


def test_full_refresh_report_matches_python_rules(spark, odd):
    header, records = python_records(spark, odd)
    columns = [h.lower() for h in header]
    n_malformed, null_keys, violations, keys = 0, 0, 0, {}
    for fields in records.values():
        if len(fields) != len(header):
            n_malformed += 1
            continue
        typed = {}
        bad = False
        for c, f in zip(columns, fields):
            value, fits = python_typed(None if f in MISSING_TOKENS else f, intake.staging_type(c))
            typed[c] = value
            bad = bad or not fits
        if typed["sk_id_curr"] is None:
            null_keys += 1
        else:
            keys[typed["sk_id_curr"]] = keys.get(typed["sk_id_curr"], 0) + 1
        if typed["target"] is None or bad:
            violations += 1
    from lendlake.plans import loading
    r = loading.application_full_refresh(spark, odd).first()
    assert (r.n_records, r.n_malformed, r.n_null_keys) == (len(records), n_malformed, null_keys)
    assert r.n_repeated_keys == sum(1 for n in keys.values() if n >= 2)
    assert r.n_constraint_violations == violations
    assert r.passed == (n_malformed == null_keys == violations == 0 and r.n_repeated_keys == 0)


def test_clean_layer_matches_python_rules(spark, odd):
    header, records = python_records(spark, odd)
    columns = [h.lower() for h in header]
    accepted, n_rejected = {}, 0
    for fields in records.values():
        if len(fields) != len(header):
            n_rejected += 1
            continue
        typed = [python_typed(None if f in MISSING_TOKENS else f, intake.staging_type(c))
                 for c, f in zip(columns, fields)]
        values = tuple(v for v, _ in typed)
        if values[0] is None or values[1] is None or not all(ok for _, ok in typed):
            n_rejected += 1
            continue
        accepted.setdefault(values[0], []).append(values)
    clean_keys = {k for k, rows in accepted.items() if len(set(rows)) == 1}
    n_rejected += sum(len(rows) for k, rows in accepted.items() if k not in clean_keys)
    from lendlake.plans import loading
    clean = loading.clean_typed_layer(spark, odd)
    assert {r.sk_id_curr for r in clean.select("sk_id_curr").collect()} == clean_keys
    assert spark.table("clean.application_rejects").count() == n_rejected
