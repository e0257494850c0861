"""WARC archives of web pages, and one globally ordered index over them.

Pages are written as WARC 1.1 records into gzip-compressed archive files. Of
captures with equal payloads one is stored in full (``response``); the others
point to it (``revisit``). Reading the archives back gives one index run per
file, sorted by URL key and time. The runs are merged by a k-way loser tree
per range of keys, which orders every URL's capture history across all files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("place", pa.int64()),
])
INDEX_COLUMNS = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
                 "payload_digest string, payload_bytes long, archive string, offset long, place long")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the payload's SHA-1: four groups of 40 bits, eight digits each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: Column) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) under ``path``.

    ``captured_at`` is the WARC date as text, such as ``2024-05-01T12:00:00Z``.
    The payload is the html in UTF-8, null as empty. Of equal payloads the
    largest page_id is the response and the smaller ones revisit it; repeated
    rows of that page_id are responses too, as are rows with a null id. Null
    URLs are stored as empty, line breaks in URLs as spaces.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select(
        "page_id", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"),
        F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", " ").alias("url"),
        captured_at.alias("date"))
    kept = records.groupBy("digest").agg(F.max("page_id").alias("kept_id"))
    records = records.join(kept, "digest")
    revisit = F.coalesce(F.col("page_id") < F.col("kept_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Date: "), "date",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("kept_id").cast("string"),
                                 F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    (records.select(F.concat(header, block).alias("value")).write
     .option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def url_key(url: str) -> str:
    """Sort key that keeps a site's pages together: host labels reversed, then the rest."""
    rest = url.partition("://")[2] or url
    host = re.match(r"[^/?#]*", rest)[0]
    return ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host):]


def _records(stream: io.BufferedIOBase, archive: str) -> Iterator[dict]:
    """Index entries of one archive, in file order."""
    offset = 0
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"{archive}: no record at offset {offset}")
        size, fields = len(line), {}
        while (line := stream.readline()) != b"\r\n":
            size += len(line)
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        length = int(fields["Content-Length"])
        block = stream.read(length)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        kind = fields["WARC-Type"]
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{archive}: damaged payload at offset {offset}")
        ids = [re.sub(r"\D*(-?\d*)>?$", r"\1", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To")]
        yield {
            "url_key": url_key(fields["WARC-Target-URI"]), "captured_at": fields["WARC-Date"],
            "page_id": int(ids[0]) if ids[0] else None, "url": fields["WARC-Target-URI"], "record_type": kind,
            "refers_to": int(ids[1]) if ids[1] else None, "payload_digest": digest,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "archive": archive, "offset": offset,
        }
        stream.read(len(RECORD_END))
        offset += size + 2 + length + len(RECORD_END)


def _order(entry: dict) -> tuple:
    return entry["url_key"], entry["captured_at"], entry["page_id"] is not None, entry["page_id"] or 0


def read_index_runs(spark: SparkSession, path: str) -> DataFrame:
    """One sorted run of index entries per archive file under ``path``.

    ``place`` numbers a run's entries. Payload digests are checked on the way.
    """
    def runs(batches):
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as stream:
                    entries = sorted(_records(stream, name), key=_order)
                for place, entry in enumerate(entries):
                    entry["place"] = place
                yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(runs, INDEX_COLUMNS)


def merge_sorted(runs: list[list]) -> Iterator[int]:
    """Merge sorted lists with a loser tree; yields the number of the list whose next item is due.

    Every inner node keeps the list that lost there, so replacing the winner
    compares only along its path to the root. Ties go to the earlier list.
    """
    count = len(runs)
    at = [0] * count

    def ahead(a: int, b: int) -> bool:
        """Whether list ``a``'s next item comes before ``b``'s; spent lists come last."""
        if at[a] >= len(runs[a]) or at[b] >= len(runs[b]):
            return at[b] >= len(runs[b]) and (at[a] < len(runs[a]) or a < b)
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (x == y and a < b)

    winners = [0] * count + list(range(count))
    losers = [0] * count
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if ahead(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield winner
        at[winner] += 1
        node = (winner + count) // 2
        while node:
            if ahead(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_index_runs(runs: DataFrame) -> DataFrame:
    """All entries ordered by URL key, time and page id.

    Each task takes one range of the order with every run's part of it, so a
    URL with very many captures spreads over several tasks. A task holds its
    range's entries in memory; ``spark.sql.shuffle.partitions`` sets how many
    ranges there are. Partitions follow each other in key order.
    """
    def merge(batches):
        table = pa.Table.from_batches(batches, INDEX_SCHEMA)
        if not len(table):
            return
        archives = table["archive"].to_pylist()
        keys = list(zip(table["url_key"].to_pylist(), table["captured_at"].to_pylist(),
                        [i is not None for i in table["page_id"].to_pylist()],
                        [i or 0 for i in table["page_id"].to_pylist()]))
        starts = [k for k, name in enumerate(archives) if not k or name != archives[k - 1]]
        nexts = list(starts)
        order = []
        for run in merge_sorted([keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]):
            order.append(nexts[run])
            nexts[run] += 1
        yield from table.take(pa.array(order)).combine_chunks().to_batches()

    ranged = runs.repartitionByRange("url_key", "captured_at", "page_id")
    return ranged.sortWithinPartitions("archive", "place").mapInArrow(merge, INDEX_COLUMNS)


def archive_pages(pages: DataFrame, path: str, captured_at: Column) -> DataFrame:
    """Write the pages' archives and index runs under ``path``; return the merged index.

    An empty table gives archives without records and an empty index.
    """
    spark = pages.sparkSession
    write_archives(pages, f"{path}/archives", captured_at)
    read_index_runs(spark, f"{path}/archives").write.parquet(f"{path}/index-runs")
    return merge_index_runs(spark.read.parquet(f"{path}/index-runs")).drop("place")
