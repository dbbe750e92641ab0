"""Delivered application CSV files, one row per text line.

The delivery arrives as (file_name, line_no, line) rows: line 1 of each file
is its header, every other line a record.  Splitting, token handling and type
inference all run as column expressions and aggregates on the executors; the
driver reads only the header (one short line) and a one-row type summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.conform import (
    BIGINT, DECIMAL, SMALLINT, STRING, decimal_from_text, integral_from_text, text_too_long,
)
from lendlake.functions.csvline import split_fields
from lendlake.functions.kinds import DECIMAL_PATTERN, FLOAT64, INT64, INTEGER_PATTERN, OBJECT
from lendlake.functions.missing import token_to_null
from lendlake.session import ensure_checkpoint_dir

FILE = "file_name"
LINE_NO = "line_no"
LINE = "line"


class NoHeader(ValueError):
    """The lines hold no header line."""


def header_columns(lines: DataFrame) -> list[str]:
    """The delivery's header fields, as written (upper case).

    All files must share one header; a second distinct header is an error,
    since records are typed column by column across files.
    """
    headers = (lines.filter(F.col(LINE_NO) == 1)
               .select(split_fields(F.col(LINE)).alias("h")).distinct().limit(2).collect())
    if not headers:
        raise NoHeader("the delivery has no header line")
    if len(headers) > 1:
        raise ValueError("delivered files do not share one header")
    return list(headers[0]["h"])


def split_records(lines: DataFrame, header: list[str]) -> DataFrame:
    """file_name, line_no, line, fields, is_malformed for every data line."""
    fields = split_fields(F.col(LINE))
    return (lines.filter(F.col(LINE_NO) > 1)
            .select(FILE, LINE_NO, LINE, fields.alias("fields"))
            .withColumn("is_malformed", F.size("fields") != len(header)))


def text_fields(records: DataFrame, header: list[str], tokens_to_null: bool = True,
                columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One text column per header field (lower-cased), beside file and line.

    ``columns`` picks header fields by their exact header name, kept in header
    order; a name the header lacks is an error.
    """
    if columns is not None:
        unknown = [c for c in columns if c not in header]
        if unknown:
            raise ValueError(f"columns not in the header: {unknown}")
        wanted = [i for i, h in enumerate(header) if h in set(columns)]
    else:
        wanted = list(range(len(header)))

    def field(i: int) -> Column:
        v = F.get(F.col("fields"), i)
        return token_to_null(v) if tokens_to_null else v

    return records.select(FILE, LINE_NO, *(keep or []),
                          *[field(i).alias(header[i].lower()) for i in wanted])


# --------------------------------------------------------------------------
# Type inference over text columns
# --------------------------------------------------------------------------

def kind_counters(columns: list[str]) -> list[Column]:
    """Aggregates telling, per column, whether values are integers or numbers."""
    out = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        not_int = v.isNotNull() & ~(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull())
        not_num = v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)
        out += [F.count_if(v.isNull()).alias(f"null{i}"),
                F.count_if(not_int).alias(f"nonint{i}"),
                F.count_if(not_num).alias(f"nonnum{i}")]
    return out


def kind_expr(i: int) -> Column:
    """The kind from the counters of column ``i``."""
    return (F.when(F.col(f"nonnum{i}") > 0, F.lit(OBJECT))
            .when((F.col(f"nonint{i}") == 0) & (F.col(f"null{i}") == 0), F.lit(INT64))
            .otherwise(F.lit(FLOAT64)))


def infer_kinds(texts: DataFrame, columns: list[str]) -> DataFrame:
    """ordinal, column_name, kind for every column, from one aggregate.

    An all-empty input gives float64 everywhere, as an all-missing column is.
    """
    agg = texts.agg(*kind_counters(columns))
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"), kind_expr(i).alias("kind"))
        for i, c in enumerate(columns)])))


def collect_kinds(texts: DataFrame, columns: list[str]) -> dict[str, str]:
    """The inferred kinds on the driver: one row per column of metadata."""
    return {r["column_name"]: r["kind"] for r in infer_kinds(texts, columns).collect()}


def apply_kinds(texts: DataFrame, kinds: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Cast each text column to its kind: bigint, double or string."""
    spark_type = {INT64: "bigint", FLOAT64: "double", OBJECT: "string"}
    cols = [F.col(f"`{c}`").cast(spark_type[k]).alias(c) if k != OBJECT else F.col(f"`{c}`")
            for c, k in kinds.items()]
    return texts.select(*(keep or []), *cols)


def read_typed(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Well-formed records, missing tokens as NULL, typed by their values."""
    header = header_columns(lines)
    records = split_records(lines, header).filter(~F.col("is_malformed"))
    texts = text_fields(records, header, columns=columns).drop(FILE, LINE_NO)
    return apply_kinds(texts, collect_kinds(texts, texts.columns))


def first_records(lines: DataFrame, n: int = 100) -> DataFrame:
    """The first n well-formed records by (file_name, line_no), typed from them only."""
    header = header_columns(lines)
    records = (split_records(lines, header).filter(~F.col("is_malformed"))
               .orderBy(FILE, LINE_NO).limit(n))
    texts = text_fields(records, header)
    kinds = collect_kinds(texts.drop(FILE, LINE_NO), [h.lower() for h in header])
    return apply_kinds(texts, kinds, keep=[FILE, LINE_NO])


# --------------------------------------------------------------------------
# The fixed staging types of the intake columns
# --------------------------------------------------------------------------

# Staging types of the delivered application columns: key BIGINT, label
# SMALLINT, counts and day numbers BIGINT, amounts and scores DECIMAL(14,3),
# everything else VARCHAR(100).
INTAKE_TYPES = {
    "sk_id_curr": BIGINT, "target": SMALLINT,
    "cnt_children": BIGINT, "days_birth": BIGINT, "days_employed": BIGINT,
    "amt_income_total": DECIMAL, "amt_credit": DECIMAL, "amt_annuity": DECIMAL,
    "amt_goods_price": DECIMAL, "own_car_age": DECIMAL,
    "ext_source_1": DECIMAL, "ext_source_2": DECIMAL, "ext_source_3": DECIMAL,
}


def staging_type(column: str) -> str:
    return INTAKE_TYPES.get(column, STRING)


def conform_text(column: str, text: Column) -> tuple[Column, Column]:
    """(typed value, fits) for a text field under the staging type."""
    t = staging_type(column)
    if t in (BIGINT, SMALLINT):
        value = integral_from_text(text, t)
    elif t == DECIMAL:
        value = decimal_from_text(text)
    else:
        return text, ~text_too_long(text)
    return value, text.isNull() | value.isNotNull()


def typed_with_reasons(records: DataFrame, header: list[str], key: str = "sk_id_curr",
                       label: str = "target") -> DataFrame:
    """Every data line typed to the staging types, with its rejection reasons.

    Columns: file_name, line_no, the typed header columns, is_malformed and
    ``reasons`` (array of strings, empty when the record is acceptable).
    """
    columns = [h.lower() for h in header]
    texts = text_fields(records, header, keep=["is_malformed", LINE])
    typed, fits = {}, {}
    for c in columns:
        typed[c], fits[c] = conform_text(c, F.col(f"`{c}`"))
    reasons = [F.when(F.col("is_malformed"), F.lit("malformed"))]
    if key in columns:
        reasons.append(F.when(F.col(f"`{key}`").isNull(), F.lit("null_key")))
    if label in columns:
        reasons.append(F.when(F.col(f"`{label}`").isNull(), F.lit("null_target")))
    for c in columns:
        kind = "text_too_long" if staging_type(c) == STRING else "bad_value"
        reasons.append(F.when(~fits[c], F.lit(f"{kind}:{c}")))
    return texts.select(
        FILE, LINE_NO, *[typed[c].alias(c) for c in columns], "is_malformed", LINE,
        F.array_compact(F.array(*reasons)).alias("reasons"))


def typed_records(lines: DataFrame, key: str = "sk_id_curr", label: str = "target",
                  materialize: bool = False) -> DataFrame:
    """Every data line typed with its reasons.

    With ``materialize`` the typed rows are written once to the shared
    checkpoint folder, so jobs that read them several times (aggregate, join
    back, split into clean and rejects) parse each line only once.
    """
    header = header_columns(lines)
    typed = typed_with_reasons(split_records(lines, header), header, key, label)
    if materialize:
        ensure_checkpoint_dir(lines.sparkSession)
        typed = typed.checkpoint(eager=True)
    return typed
