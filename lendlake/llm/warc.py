"""Web archives: write pages as WARC files, read them back, and merge their indexes into capture histories."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
LEAST_SHARED = 1000
CAPTURE = ("url_key string, captured_at string, archive string, offset long, page_id string, url string, "
           "record_type string, refers_to string, payload_digest string, payload_bytes long")


def write_archives(pages: DataFrame, path: str, captured_at: Column, id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html", records_per_file: int = 5000) -> None:
    """Write one record per page as gzip-compressed WARC/1.1 files.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one with
    the greatest id is stored whole, and the others as revisits that refer to
    it.  A NULL payload is empty.  White space and control characters in URLs
    are written as ``%20``.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(url_column, F.lit("")).alias("url"),
                        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                        F.coalesce(payload_column, F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    shared = (rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 AND kept IS NOT NULL"))
    rows = rows.join(shared, "digest", "left").withColumn(
        "revisit", F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept")))

    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                     F.col("size").cast("string"), F.lit(LINE * 2), F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: "), name("id"), F.lit(f"{LINE}WARC-Date: "), F.coalesce("date", F.lit("")),
        F.lit(f"{LINE}WARC-Target-URI: "), F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20"),
        F.lit(f"{LINE}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("revisit"), F.concat(
            F.lit(f"{LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"{LINE}WARC-Refers-To: "), name("kept"))).otherwise(""),
        F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "),
        F.octet_length("block").cast("string"), F.lit(LINE * 2), F.col("block"))
    # A record ends with two line breaks: as the writer's line end they make plain WARC files.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", LINE * 2).option(
        "compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def url_key(url: str) -> str:
    """The host's parts from last to first, then path and query, in lower case: pages of one site sort together."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(LINE)
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        size = int(headers["Content-Length"])
        yield at, headers, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The index of each archive as a run sorted by URL key and time.

    Digests and sizes of stored payloads are taken from the payloads themselves,
    those of revisits from their headers.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                run = []
                for offset, headers, block in records(zlib.decompress(content.as_py(), 47)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["WARC-Type"] == "revisit"
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
                    digest = headers["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()
                    page, refers = (headers.get(k, "")[10:-1] or None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    url = headers["WARC-Target-URI"]
                    run.append((url_key(url), headers["WARC-Date"], archive.as_py(), offset, page, url,
                                headers["WARC-Type"], refers, digest, size))
                yield _batch(sorted(run, key=lambda r: r[:4]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(runs, CAPTURE)


def _batch(rows: list[tuple], extra: str = "") -> pa.RecordBatch:
    names = [column.split()[0] for column in (CAPTURE + extra).split(", ")]
    whole = {"offset", "payload_bytes", "part", "place"}
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if n in whole else pa.string()) for n, c in zip(names, columns)], names)


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: one comparison per level for each row that leaves.

    Rows must differ before the first column that can be NULL.
    """
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    k = len(sources)

    def before(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] <= heads[b]

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + k) // 2
        while node:
            if not before(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time, archive and offset, as ``part`` and ``place`` within it tell.

    Sorted runs are cut at common borders; each task merges what the runs hold
    between two of them.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(row[2], []).append(row)
        part, out = TaskContext.get().partitionId(), []
        for place, row in enumerate(merge_runs(runs.values())):
            out.append((*row, part, place))
            if len(out) == 10_000:
                yield _batch(out, ", part long, place long")
                out = []
        yield _batch(out, ", part long, place long")

    dealt = captures.repartitionByRange("url_key", "captured_at", "archive", "offset")
    runs = dealt.sortWithinPartitions("archive", "url_key", "captured_at", "offset")
    return runs.mapInArrow(merged, CAPTURE + ", part long, place long")

