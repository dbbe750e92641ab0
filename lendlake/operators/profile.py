"""Table profiling in one scan.

Each profile is one ``agg`` over all columns (partial aggregation on the
executors, a single row through the shuffle) reshaped into one row per column
with ``inline``.  Nothing but that one row per aggregate reaches the driver's
plan; the driver only reads the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.kinds import kind_of, numeric_columns, string_columns
from lendlake.functions.missing import is_floating, missing, present
from lendlake.session import ensure_checkpoint_dir


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _rows_from_struct_array(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregate row into many rows, one struct each."""
    return agg_row.select(F.inline(F.array(*structs)))


# --------------------------------------------------------------------------
# Shape, kinds, missing values
# --------------------------------------------------------------------------

def table_shape(df: DataFrame) -> DataFrame:
    """n_rows (every row) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def column_kinds(df: DataFrame) -> list[tuple[int, str, str]]:
    """(ordinal, column_name, kind) from the schema; metadata only."""
    return [(i + 1, f.name, kind_of(f.dataType)) for i, f in enumerate(df.schema.fields)]


def column_info(df: DataFrame) -> DataFrame:
    """ordinal, column_name, kind, n_non_null, from one aggregate."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(~missing(_q(f.name), f.dataType)).alias(f"c{i}")
                   for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                        F.lit(kind_of(f.dataType)).alias("kind"),
                        F.col(f"c{i}").alias("n_non_null"))
               for i, f in enumerate(fields)]
    return _rows_from_struct_array(agg, structs)


def type_histogram(df: DataFrame) -> DataFrame:
    """kind, n_columns; largest first, ties by kind."""
    return (column_info(df).groupBy("kind").agg(F.count(F.lit(1)).alias("n_columns"))
            .orderBy(F.desc("n_columns"), "kind"))


def _schema_kind_histogram(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    kinds = spark.createDataFrame([(k,) for _, _, k in column_kinds(df)], "kind string")
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("n_columns"))


def missing_counts(df: DataFrame) -> DataFrame:
    """column_name, ordinal, n_rows, n_missing from one aggregate."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(missing(_q(f.name), f.dataType)).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                        F.col("n_rows").alias("n_rows"), F.col(f"m{i}").alias("n_missing"))
               for i, f in enumerate(fields)]
    return _rows_from_struct_array(agg, structs)


def null_fraction(df: DataFrame) -> DataFrame:
    """column_name, null_fraction (NULL on an empty table)."""
    return missing_counts(df).select(
        "column_name",
        F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("null_fraction"))


def top_missing_columns(fractions: DataFrame, k: int = 15) -> DataFrame:
    """The k columns with the highest fraction; ties by name.

    ``fractions`` has one row per column, so the global ordering is bounded by
    the column count.
    """
    w = Window.orderBy(F.desc_nulls_last("null_fraction"), "column_name")
    return (fractions.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("rank", "column_name", "null_fraction"))


def missingness_summary(fractions: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles, max, n_with_missing."""
    f = F.col("null_fraction")
    return fractions.agg(
        F.count(f).alias("n_columns"),
        F.avg(f).alias("mean"),
        F.stddev_samp(f).alias("std"),
        F.min(f).alias("min"),
        F.percentile(f, 0.25).alias("p25"),
        F.percentile(f, 0.5).alias("p50"),
        F.percentile(f, 0.75).alias("p75"),
        F.max(f).alias("max"),
        F.count_if(f > 0).alias("n_with_missing"),
    )


def class_balance(df: DataFrame, column: str = "target") -> DataFrame:
    """value, n, proportion of each non-NULL value; largest first."""
    counts = (df.filter(_q(column).isNotNull())
              .groupBy(_q(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("proportion", F.col("n") / total)
            .orderBy(F.desc("n"), "value"))


def max_text_length(df: DataFrame, null_as: str | None = None) -> DataFrame:
    """Longest value per string column, in code points; NULLs ignored.

    ``null_as='nan'`` counts a missing value as the text 'nan', as a profiler
    that stringifies missing values does.
    """
    cols = string_columns(df.schema)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, max_len int")

    def length(c: str) -> Column:
        v = _q(c) if null_as is None else F.coalesce(_q(c), F.lit(null_as))
        return F.max(F.length(v))

    agg = df.agg(*[length(c).alias(f"l{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"l{i}").alias("max_len"))
               for i, c in enumerate(cols)]
    return _rows_from_struct_array(agg, structs)


# --------------------------------------------------------------------------
# Numbers and values
# --------------------------------------------------------------------------

def numeric_column_summary(df: DataFrame) -> DataFrame:
    """n, mean, sample std, min, max per numeric column over non-missing values."""
    fields = [f for f in df.schema.fields if f.name in set(numeric_columns(df.schema))]
    exprs = []
    for i, f in enumerate(fields):
        v = present(_q(f.name), f.dataType).cast("double")
        exprs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                  F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                  F.max(v).alias(f"hi{i}")]
    agg = df.agg(*exprs)
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("n"),
                        F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, f in enumerate(fields)]
    return _rows_from_struct_array(agg, structs)


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def numeric_quantiles_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of every numeric column in one pass.

    ``percentile_approx`` keeps a mergeable sketch per column per task; its
    rank error is about 1/accuracy of n.
    """
    fields = [f for f in df.schema.fields if f.name in set(numeric_columns(df.schema))]
    probs = F.array(*[F.lit(q) for q in QUANTILES])
    exprs = []
    for i, f in enumerate(fields):
        v = present(_q(f.name), f.dataType).cast("double")
        exprs += [F.count(v).alias(f"n{i}"),
                  F.percentile_approx(v, probs, accuracy).alias(f"q{i}")]
    agg = df.agg(*exprs)
    names = ("p01", "p25", "p50", "p75", "p99")
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("n"),
                        *[F.col(f"q{i}")[j].alias(n) for j, n in enumerate(names)])
               for i, f in enumerate(fields)]
    return _rows_from_struct_array(agg, structs)


def _value_key(c: Column, dtype: T.DataType) -> Column:
    """A text key that compares numbers by value (-0.0 equals 0.0)."""
    if is_floating(dtype):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return c.cast("string")


def _typed_slots(c: Column, dtype: T.DataType) -> list[Column]:
    """The value in one of three typed slots (integral, floating, other), others NULL.

    Grouping on the slots compares numbers by value: Spark normalises -0.0 to
    0.0 in grouping keys, and missing values were already turned into NULL.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return [c.cast("long"), F.lit(None).cast("double"), F.lit(None).cast("string")]
    if is_floating(dtype):
        return [F.lit(None).cast("long"), c.cast("double"), F.lit(None).cast("string")]
    return [F.lit(None).cast("long"), F.lit(None).cast("double"), c.cast("string")]


def column_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column.

    Values are unpivoted to (ordinal, typed value) without formatting numbers
    as text; the first aggregate de-duplicates them (map-side first, so a hot
    value costs one row per task) and the second counts per column.
    """
    fields = df.schema.fields
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"),
                 *[s.alias(n) for s, n in zip(_typed_slots(present(_q(f.name), f.dataType), f.dataType),
                                              ("lv", "dv", "sv"))])
        for i, f in enumerate(fields)])
    values = df.select(F.inline(pairs)).filter(
        F.col("lv").isNotNull() | F.col("dv").isNotNull() | F.col("sv").isNotNull())
    counts = values.distinct().groupBy("ordinal").agg(F.count(F.lit(1)).alias("n_distinct"))
    spark = df.sparkSession
    columns = spark.createDataFrame([(i + 1, f.name) for i, f in enumerate(fields)],
                                    "ordinal int, column_name string")
    # counts has at most one row per column, so broadcasting it is bounded.
    return (columns.join(F.broadcast(counts), "ordinal", "left")
            .select("ordinal", "column_name",
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def value_keys(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, v: every non-missing value as a comparable text key."""
    pairs = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 _value_key(present(_q(f.name), f.dataType), f.dataType).alias("v"))
        for f in df.schema.fields])
    return df.select(F.inline(pairs))


def column_cardinality_approx(values: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per (table_name, column_name).

    ``values`` comes from ``value_keys``.  One sketch expression, grouped by
    column: each task keeps one small sketch per column and only those cross
    the shuffle.
    """
    return values.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("v", rsd).alias("n_distinct_est"))


def target_rate_by_category(df: DataFrame, label: str = "target") -> DataFrame:
    """Default rate per value (NULL included) of every string column."""
    cols = string_columns(df.schema)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).alias("value"))
                      for c in cols])
    labelled = df.filter(_q(label).isNotNull())
    exploded = labelled.select(F.inline(pairs), _q(label).alias("__label"))
    return (exploded.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("__label") == 1).alias("n_default"))
            .withColumn("default_rate", F.col("n_default") / F.col("n")))


def null_fraction_by_table(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, n_rows, n_missing, null_fraction."""
    return missing_counts(df).select(
        F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_missing",
        F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("null_fraction"))


# --------------------------------------------------------------------------
# The one-pass report
# --------------------------------------------------------------------------

def profile_partials(df: DataFrame, label: str = "target") -> DataFrame:
    """Per label value: row count, missing count per column, max text length.

    One scan and one small shuffle (a row per label value per task); every
    report item is derived from these few rows.
    """
    fields = df.schema.fields
    texts = string_columns(df.schema)
    return df.groupBy(_q(label).alias("__label")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(missing(_q(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
        *[F.max(F.length(_q(c))).alias(f"l{j}") for j, c in enumerate(texts)],
    )


def profile_report(df: DataFrame, label: str = "target", k: int = 15) -> DataFrame:
    """report, item, value for shape, kinds, fractions, top missing, balance,
    missingness summary and text lengths, all from one scan."""
    spark = df.sparkSession
    fields = df.schema.fields
    texts = string_columns(df.schema)
    # The partials are one row per label value; writing them once to the
    # shared checkpoint folder lets every report section read them without
    # scanning the table again.
    ensure_checkpoint_dir(spark)
    parts = profile_partials(df, label).checkpoint(eager=True)
    totals = parts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        *[F.sum(f"m{i}").alias(f"m{i}") for i in range(len(fields))],
        *[F.max(f"l{j}").alias(f"l{j}") for j in range(len(texts))],
    )
    fractions = totals.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.try_divide(F.col(f"m{i}").cast("double"), F.col("n_rows")).alias("null_fraction"))
        for i, f in enumerate(fields)])))

    def item(report: str, name: Column, value: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), name.cast("string").alias("item"),
                        value.cast("double").alias("value"))

    shape = totals.select(F.inline(F.array(
        item("shape", F.lit("n_rows"), F.col("n_rows")),
        item("shape", F.lit("n_columns"), F.lit(len(fields))))))
    kinds = _schema_kind_histogram(df).select(
        F.lit("kind").alias("report"), F.col("kind").alias("item"),
        F.col("n_columns").cast("double").alias("value"))
    nulls = fractions.select(F.lit("null_fraction").alias("report"),
                             F.col("column_name").alias("item"), F.col("null_fraction").alias("value"))
    top = top_missing_columns(fractions, k).select(
        F.lit("top_missing").alias("report"), F.col("column_name").alias("item"),
        F.col("null_fraction").alias("value"))
    labelled = parts.filter(F.col("__label").isNotNull())
    balance = labelled.select(
        F.lit("class_balance").alias("report"), F.col("__label").cast("string").alias("item"),
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("value"))
    summary = missingness_summary(fractions)
    summary_cols = ["n_columns", "mean", "std", "min", "p25", "p50", "p75", "max", "n_with_missing"]
    missingness = summary.select(F.inline(F.array(*[
        item("missingness", F.lit(c), F.col(c)) for c in summary_cols])))
    if texts:
        lengths = totals.select(F.inline(F.array(*[
            item("max_len", F.lit(c), F.col(f"l{j}")) for j, c in enumerate(texts)])))
    else:
        lengths = spark.createDataFrame([], "report string, item string, value double")
    return (shape.unionByName(kinds).unionByName(nulls).unionByName(top)
            .unionByName(balance).unionByName(missingness).unionByName(lengths))
