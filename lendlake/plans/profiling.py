"""Profiling jobs over the applications table.

They answer the questions asked before staging: how big is the table, which
columns are numbers or text, which columns are most incomplete, how balanced
is the label, how long are the texts and how many distinct values each column
holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.kinds import string_columns
from lendlake.operators import profile
from lendlake.sources.tables import TYPED_SOURCES, read_table


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the applications table."""
    return profile.table_shape(_apps(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's kind and non-missing count."""
    return profile.column_info(_apps(spark, data_dir))


def type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns per kind, largest first."""
    return profile.type_histogram(_apps(spark, data_dir))


def null_fraction_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per column."""
    return profile.null_fraction(_apps(spark, data_dir))


def top_missing_columns(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k most incomplete columns."""
    return profile.top_missing_columns(profile.null_fraction(_apps(spark, data_dir)), k)


def missingness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the per-column missing fractions."""
    return profile.missingness_summary(profile.null_fraction(_apps(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative frequency of each label value."""
    return profile.class_balance(_apps(spark, data_dir), "target")


def max_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest value of each text column."""
    return profile.max_text_length(_apps(spark, data_dir))


def select_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the text columns, in table order, every row kept."""
    apps = _apps(spark, data_dir)
    return apps.select(*[f"`{c}`" for c in string_columns(apps.schema)])


def application_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile as (report, item, value) from one scan."""
    return profile.profile_report(_apps(spark, data_dir), "target", 15)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values per column."""
    return profile.column_cardinality(_apps(spark, data_dir))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every column of every typed source."""
    values = None
    for t in TYPED_SOURCES:
        part = profile.value_keys(read_table(spark, data_dir, t), t)
        values = part if values is None else values.unionByName(part)
    return profile.column_cardinality_approx(values)


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min and max of each numeric column."""
    return profile.numeric_column_summary(_apps(spark, data_dir))


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each numeric column, one pass."""
    return profile.numeric_quantiles_approx(_apps(spark, data_dir))


def target_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per value of each text column."""
    return profile.target_rate_by_category(_apps(spark, data_dir), "target")


def null_fraction_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every column of every typed source."""
    parts = [profile.null_fraction_by_table(read_table(spark, data_dir, t), t)
             for t in TYPED_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
