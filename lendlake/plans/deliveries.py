"""All delivered data sets, from CSV files through text staging into typed clean tables.

Every delivered record ends in one place: the clean table of its source, its
quarantine table with a reason, or the count of removed copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators.loading import MALFORMED, read_csv_text
from lendlake.sources import lake

# The key by which each kind of history names its parents, and the tables that hold them.
PARENTS = {
    "bureau": ("sk_id_curr", ("application_train", "application_test")),
    "previous_application": ("sk_id_curr", ("application_train", "application_test")),
    "bureau_balance": ("sk_id_bureau", ("bureau",)),
    "pos_cash_balance": ("sk_id_prev", ("previous_application",)),
    "installments_payments": ("sk_id_prev", ("previous_application",)),
    "credit_card_balance": ("sk_id_prev", ("previous_application",)),
}
# Tables that may hold one record for each key only.
ONE_PER_KEY = {"application_train": "sk_id_curr", "application_test": "sk_id_curr"}


def stage_delivery(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Stage a headed CSV file set as ``staging.<source>_text``: every field as text, malformed lines whole."""
    texts = read_csv_text(spark, path)
    return lake.replace_table(texts.withColumn("source_file", F.col("_metadata.file_path")), "staging", f"{source}_text")


def _keys(staged: DataFrame, column: str, kind: T.DataType) -> DataFrame:
    """Keys of well-formed records."""
    return staged.where(F.col(MALFORMED).isNull()).select(F.col(column).cast(kind).alias(column))


def conflicting_keys(records: DataFrame, column: str, kind: T.DataType) -> DataFrame:
    """``__key`` of different records that share it; only records whose key is repeated are compared."""
    key = F.col(column).cast(kind)
    repeated = lake.written(records.groupBy(key.alias("__key")).count().where("count > 1").select("__key"), "repeated-keys")
    return (records.join(repeated, key.eqNullSafe(F.col("__key"))).distinct()
            .groupBy("__key").count().where("count > 1").select("__key"))


def orphan_keys(records: DataFrame, column: str, kind: T.DataType, parent_keys: DataFrame) -> DataFrame:
    """``__key`` that records name and no parent has, NULL included."""
    known = parent_keys.select(F.col(column).alias("__parent")).distinct()
    return records.select(F.col(column).cast(kind).alias("__key")).distinct().join(
        known, F.col("__key") == F.col("__parent"), "left_anti")


def split_records(staged: DataFrame, schema: T.StructType, one_per: str | None = None, link: str | None = None,
                  parent_keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean, set aside): distinct well-formed records, typed; those set aside have their ``reason`` first.

    ``conflict``: the key ``one_per`` also has a different record; ``orphan``: no
    parent has the key ``link``.  The keys at fault are found and stored first.  They are
    few in most deliveries, so whole records are shuffled only to remove copies.
    A field that does not fit its type is an error.
    """
    records = staged.where(F.col(MALFORMED).isNull()).select(*schema.fieldNames())
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
    faults = []
    if one_per:
        faults.append(("conflict", one_per, conflicting_keys(records, one_per, schema[one_per].dataType)))
    if link:
        faults.append(("orphan", link, orphan_keys(records, link, schema[link].dataType, parent_keys)))
    aside = records.limit(0).select(F.lit("").alias("reason"), *typed)
    for reason, column, keys in faults:
        keys = lake.written(keys, f"{reason}-keys")
        at_fault = F.col(column).cast(schema[column].dataType).eqNullSafe(F.col("__key"))
        aside = aside.unionByName(records.join(keys, at_fault, "left_semi").distinct().select(F.lit(reason).alias("reason"), *typed))
        records = records.join(keys, at_fault, "left_anti")
    return records.distinct().select(*typed), aside


def clean_deliveries(spark: SparkSession, deliveries: dict[str, str], schemas: dict[str, T.StructType],
                     parents: dict[str, tuple[str, tuple[str, ...]]] = PARENTS,
                     one_per_key: dict[str, str] = ONE_PER_KEY) -> DataFrame:
    """Stage, check and clean data sets that refer to each other, and account for every record.

    ``deliveries`` has the CSV folder of each source, ``schemas`` the types of its
    clean table.  Writes ``staging.<source>_text``, ``clean.<source>`` and
    ``clean.<source>_quarantine`` (``reason``, the whole ``raw_line`` of malformed
    records, and the fields of the others).  Every record counts once, under the
    first that applies: malformed (its number of fields differs from the header's),
    copy of another record, conflict, orphan, clean.  Parents are looked up among
    all well-formed records, also those that are set aside for another reason.
    """
    staged = {name: stage_delivery(spark, path, name) for name, path in deliveries.items()}
    report = []
    for name, schema in schemas.items():
        link, sources = parents.get(name, (None, ()))
        keys = None
        for source in sources:
            found = _keys(staged[source], link, schema[link].dataType)
            keys = found if keys is None else keys.unionByName(found)
        clean, aside = split_records(staged[name], schema, one_per_key.get(name), link, keys)
        clean = lake.replace_table(clean, "clean", name)
        aside = aside.select("reason", F.lit(None).cast("string").alias("raw_line"), *schema.fieldNames())
        malformed = staged[name].where(F.col(MALFORMED).isNotNull()).select(
            F.lit("malformed").alias("reason"), F.col(MALFORMED).alias("raw_line"),
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        quarantine = lake.replace_table(aside.unionByName(malformed), "clean", f"{name}_quarantine")
        found = dict(quarantine.groupBy("reason").count().collect())
        n_records, n_clean = staged[name].count(), clean.count()
        n_malformed, n_conflicts, n_orphans = (found.get(r, 0) for r in ("malformed", "conflict", "orphan"))
        n_copies = n_records - n_malformed - n_conflicts - n_orphans - n_clean
        report.append((name, n_records, n_malformed, n_copies, n_conflicts, n_orphans, n_clean))
    return spark.createDataFrame(report, "source string, n_records long, n_malformed long, n_copies long, "
                                         "n_conflicts long, n_orphans long, n_clean long")
