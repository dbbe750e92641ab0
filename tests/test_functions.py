"""Column expressions: CSV splitting, missing tokens, kinds, rounding, conformance."""

from decimal import Decimal

from pyspark.sql import functions as F

from lendlake.functions.conform import (
    decimal_from_double, decimal_from_text, integral_from_text, round_half_even_2, text_too_long,
)
from lendlake.functions.csvline import split_fields
from lendlake.functions.missing import token_to_null
from lendlake.sources import intake


def test_split_fields_quotes_and_empties(spark):
    df = spark.createDataFrame([("a,,b",), (",x",), ("a,",), ('"a ""b"", c",d',), ('ab"c,d',)], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "x"], ["a", ""], ['a "b", c', "d"], ['ab"c', "d"]]


def test_missing_tokens_become_null(spark):
    tokens = ["", "NA", "nan", "NULL", "N/A", "#N/A", "None", "null", "-nan", "NaN", "<NA>", "n/a", "x", " NA"]
    df = spark.createDataFrame([(t,) for t in tokens], "v string")
    got = [r[0] for r in df.select(token_to_null(F.col("v"))).collect()]
    assert got[:12] == [None] * 12
    assert got[12:] == ["x", " NA"]


def test_kind_inference(spark):
    cases = {"a": ["1", "2"], "b": ["1", None], "c": [None, None], "d": ["1", "1.5"], "e": ["1", "1d"],
             "f": [" 1", "2"], "g": ["-3", "+4"]}
    rows = list(zip(*cases.values()))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cases))
    kinds = intake.collect_kinds(df, list(cases))
    assert kinds == {"a": "int64", "b": "float64", "c": "float64", "d": "float64", "e": "object",
                     "f": "object", "g": "int64"}


def test_cents_rounding_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even_2(F.col("x"))).collect()]
    assert got[:2] == [1.01, 0.12]


def test_decimal_conformance(spark):
    df = spark.createDataFrame([(0.0185,), (-0.0185,), (1e11,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(decimal_from_double(F.col("x"))).collect()]
    assert got == [Decimal("0.019"), Decimal("-0.019"), None, None, None]
    texts = spark.createDataFrame([("1.0",), ("1.5",), ("1e3",), ("abc",), ("99999999999",), ("100000000000",)],
                                  "t string")
    ints = [r[0] for r in texts.select(integral_from_text(F.col("t"))).collect()]
    assert ints == [1, None, 1000, None, 99999999999, 100000000000]
    decs = [r[0] for r in texts.select(decimal_from_text(F.col("t"))).collect()]
    assert decs == [Decimal("1.000"), Decimal("1.500"), Decimal("1000.000"), None,
                    Decimal("99999999999.000"), None]


def test_text_limit_counts_code_points(spark):
    df = spark.createDataFrame([("a" * 100,), ("a" * 101,), ("é" * 100,), ("a" * 100 + "   ",)], "t string")
    strict = [r[0] for r in df.select(text_too_long(F.col("t"))).collect()]
    lenient = [r[0] for r in df.select(text_too_long(F.col("t"), allow_trailing_spaces=True)).collect()]
    assert strict == [False, True, False, True]
    assert lenient == [False, True, False, False]
