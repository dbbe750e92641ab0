"""The layered table store: staging, clean and features layers as databases.

Each write goes to a fresh version folder under the layer's location and the
catalog table is repointed only after the new data is written (and, where the
caller asks, checked).  A failed write therefore leaves the previous version
readable, and reruns never append to an old version.  Old version folders are
kept for rollback; expiring them is an operator task, like vacuuming.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.session import scratch_dir, warehouse_root

LAYERS = ("staging", "clean", "features")


def ensure_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def _layer_location(spark: SparkSession, layer: str) -> str:
    row = spark.sql(f"DESCRIBE DATABASE `{layer}`").collect()
    info = {r[0]: r[1] for r in row}
    loc = info.get("Location") or f"{warehouse_root(spark)}/{layer}.db"
    return loc.rstrip("/")


def new_version_path(spark: SparkSession, layer: str, table: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{_layer_location(spark, layer)}/{table}/v_{stamp}_{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, layer: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{layer}.{table}")


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def point_table(spark: SparkSession, layer: str, table: str, path: str,
                schema: StructType | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Make ``layer.table`` read the Parquet data at ``path``.

    Pass ``schema`` (and the partition columns in it) where the folder may hold no rows yet.

    An unpartitioned table with an unchanged schema is repointed in place;
    otherwise the (external) table definition is replaced, which never
    deletes data.  Partition folders such as ``batch_id=N`` are registered.
    """
    name = f"`{layer}`.`{table}`"
    if schema is not None:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{path}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return
    if table_exists(spark, layer, table):
        new_schema = spark.read.parquet(path).schema
        if not _is_partitioned(spark, name) and spark.table(name).schema == new_schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {name}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if _is_partitioned(spark, name):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def write_version(df: DataFrame, layer: str, table: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new version folder of ``layer.table``; return the path."""
    spark = df.sparkSession
    ensure_layers(spark, (layer,))
    path = new_version_path(spark, layer, table)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so that several steps can use it."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, layer: str, table: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version and repoint the table to it; return the table."""
    spark = df.sparkSession
    path = write_version(df, layer, table, partition_by)
    point_table(spark, layer, table, path)
    return spark.table(f"`{layer}`.`{table}`")


def create_empty_table(spark: SparkSession, layer: str, table: str, ddl: str) -> DataFrame:
    """Create (or reset) ``layer.table`` as an empty typed table."""
    empty = spark.createDataFrame([], ddl)
    return replace_table(empty, layer, table)


def promote(spark: SparkSession, table: str, source_layer: str, target_layer: str) -> DataFrame:
    """Move ``source_layer.table`` into ``target_layer``: copy, verify the row count, drop the source.

    Catalog tables cannot be renamed across databases, so the data is copied
    to a new version in the target layer first; the source is dropped only
    after the copy checks out.
    """
    ensure_layers(spark, (target_layer,))
    if spark.catalog.getTable(f"{source_layer}.{table}").tableType != "EXTERNAL":
        raise ValueError(f"{source_layer}.{table} is a managed table; dropping it after the copy would "
                         "delete its files, so it is not moved")
    source = spark.table(f"`{source_layer}`.`{table}`")
    moved = replace_table(source, target_layer, table)
    n_source, n_moved = source.count(), moved.count()
    if n_source != n_moved:
        raise RuntimeError(f"copy of {source_layer}.{table} has {n_moved} rows, source has {n_source}")
    spark.sql(f"DROP TABLE `{source_layer}`.`{table}`")
    return moved


def preview_rows(spark: SparkSession, layer: str, table: str, n: int = 5,
                 order_by: list[str] | None = None) -> DataFrame:
    """The first n rows of a table (ordered by ``order_by`` when given, for a repeatable preview)."""
    df = spark.table(f"`{layer}`.`{table}`")
    return (df.orderBy(*order_by) if order_by else df).limit(n)
