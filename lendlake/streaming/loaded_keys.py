"""The keys that earlier batches loaded, asked without reading them all.

A Bloom filter says of most new keys that no earlier batch had them.  The few keys
that it lets through are looked up exactly, in the groups of stored keys that they
would be in.  The answer is therefore exact, however full the filter is.

The filter is cut into bitmaps of 32,768 bits.  All bits of a key lie in one
bitmap, so a lookup is one join on the bitmap's number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources import lake
from lendlake.sources.keyed_table import KeyedTable
from lendlake.streaming.common import BATCH, read_batches, write_batch

BITS = 32_768  # of one bitmap, as bitmap_construct_agg builds it
BITS_PER_KEY = 8
GROUP = "key_group"


class LoadedKeys:
    """Stored keys under ``path``; ``bitmaps`` limits the filter to 4 KB each (128 MB by default).

    The default keeps false hits below 1 in 1,000 up to 60 million keys.  Beyond that more
    keys take the exact lookup, and answers stay the same.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, bitmaps: int = 32_768, groups: int = 64) -> None:
        self.path, self.key, self.bitmaps, self.groups = f"{path.rstrip('/')}/keys", key, bitmaps, groups
        schema = T.StructType.fromDDL("bitmap int, bits binary")
        self.filter = KeyedTable(spark, f"{path.rstrip('/')}/filter", "bitmap", schema, buckets=8)

    def _placed(self, keys: DataFrame) -> DataFrame:
        """The distinct keys with their bitmap, their bits in it and their group."""
        key = F.col(self.key)
        number = lambda salt, n: F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(n)).cast("int")
        return keys.select(key).filter(key.isNotNull()).distinct().select(
            key, number(-1, self.bitmaps).alias("bitmap"), number(-2, self.groups).alias(GROUP),
            F.array(*[number(i, BITS) for i in range(BITS_PER_KEY)]).alias("places"))

    def seen(self, keys: DataFrame, before: int) -> DataFrame | None:
        """Those of ``keys`` that batches before this one stored; None where there are none to look up."""
        byte = lambda place: F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = lambda place: F.getbit(byte(place), place % 8) == 1
        possible = lake.written(self._placed(keys).join(self.filter.read(), "bitmap")
                                .filter(F.forall("places", is_set)).select(self.key, GROUP), "possible-keys")
        groups = [r[0] for r in possible.select(GROUP).distinct().collect()]  # at most ``groups`` numbers
        stored = read_batches(keys.sparkSession, self.path, before) if groups else None
        if stored is None:
            return None
        return possible.join(stored.filter(F.col(GROUP).isin(groups)), [GROUP, self.key], "left_semi").select(self.key)

    def add(self, keys: DataFrame, batch_id: int) -> None:
        """Store a batch's keys; a replay of the batch stores them again in the same place."""
        placed = self._placed(keys).persist()
        write_batch(placed.select(self.key, GROUP).repartition(GROUP), self.path, batch_id, (GROUP,))
        bits = placed.select("bitmap", F.explode("places").alias("place")).groupBy("bitmap").agg(
            F.bitmap_construct_agg("place").alias("bits"))
        self.filter.update(batch_id, bits, lambda rows: rows.groupBy("bitmap").agg(F.bitmap_or_agg("bits").alias("bits")))
        placed.unpersist()
