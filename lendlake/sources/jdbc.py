"""Writing rows to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str],
              batch_size: int = 50_000, num_partitions: int | None = None,
              truncate_first: bool = False) -> None:
    """Append (or, with ``truncate_first``, truncate and reload) ``table``.

    Executors write in parallel, each partition in batches of ``batch_size``
    rows and its own transaction; ``num_partitions`` caps concurrent
    connections so the database is not overrun.  Credentials come in
    ``properties`` from the caller, never from code.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in properties.items():
        writer = writer.option(key, value)
    if truncate_first:
        writer.option("truncate", True).mode("overwrite").save()
    else:
        writer.mode("append").save()
