"""Web archives (WARC) of captured pages, and their captures in global order.

Pages are written as standard WARC files by Spark's own writer, so a lost task leaves nothing
half written. A page whose payload another capture has as well becomes a short revisit record.
Reading an archive checks every payload against its digest and gives one sorted run of index
entries per file. The runs are merged like files on disk in an external sort: each range of URL
keys and times is merged from its share of all runs by a loser tree, and the ranges follow each
other, so the histories of all URLs come out in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir

RECORD_END = "\r\n\r\n"
ENTRY = ("url_key string, captured_at string, page_id long, url string, archive string, offset long, payload_bytes long, "
         "payload_digest string, record_type string, refers_to long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives carry it; each five hex digits make four of base32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, *, captured_at: Column | None = None, least_bytes: int = 0,
                   records_per_file: int = 1000, file_bytes: int = 64 << 20) -> None:
    """Write one WARC record for each row of ``page_id, url, html`` to files below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is
    stored in full and the others refer to it. A null page has an empty payload; without a URL the
    record has no target. A file holds at most ``records_per_file`` records and about ``file_bytes``
    bytes, so larger pages share a file with fewer others or none. ``captured_at`` is the capture time; without it page ids, given in order
    of capture, count as seconds. Other columns are ignored.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    time = F.timestamp_seconds("page_id") if captured_at is None else captured_at
    rows = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), html.alias("html"),
        F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        F.octet_length(html).alias("size"), base32_sha1(html.cast("binary")).alias("digest"))
    # Stored first, so that Spark knows how few payloads repeat and need not shuffle the pages.
    repeated_dir = fresh_dir(spark, "repeated-payloads")
    (rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
     .where("n > 1").select("digest", "stored").write.parquet(repeated_dir))
    known = rows.join(spark.read.parquet(repeated_dir), "digest", "left")
    revisit = (F.col("size") >= least_bytes) & (F.col("stored") != F.col("page_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"),
                     F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">\r\nWARC-Date: "), F.col("time"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("url")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            F.col("stored"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit("\r\n\r\n"), F.col("block"))
    records = known.withColumn("block", block).select("size", record.alias("value"))
    usual, large = file_bytes // records_per_file, file_bytes // max(records_per_file // 32, 1)
    size = F.col("size")
    for fits, n, mode in [(size <= usual, records_per_file, "errorifexists"),
                          ((size > usual) & (size <= large), max(records_per_file // 32, 1), "append"),
                          ((size > usual) & (size > large), 1, "append")]:
        (records.where(fits).select("value").write.mode(mode)
         .option("lineSep", RECORD_END).option("maxRecordsPerFile", n).text(path))


def url_key(url: str | None) -> str:
    """The URL with its host reversed (``com,example)/path``), so that captures of a site sort together."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url.lower()
    port = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path.lower() or '/'}{query.lower()}"


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        block = end + 4
        after = block + int(headers["Content-Length"])
        yield at, headers, content[block:after]
        at = after + len(RECORD_END)


def _page_id(uri: str | None) -> int | None:
    return int(uri.removeprefix("<urn:page:").removesuffix(">")) if uri else None


def _entry(archive: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    http, payload = block.split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b": ", 1)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (
            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in {archive} at byte {offset}")
    url = headers.get("WARC-Target-URI")
    return (url_key(url), headers["WARC-Date"], _page_id(headers["WARC-Record-ID"]), url, archive, offset, size, digest,
            headers["WARC-Type"], _page_id(headers.get("WARC-Refers-To")))


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives below ``path``, each file's sorted by URL key, time and page."""
    names = [part.split()[0] for part in ENTRY.split(", ")]
    types = [pa.int64() if part.endswith("long") else pa.string() for part in ENTRY.split(", ")]

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                run = sorted((_entry(archive, *r) for r in read_records(content.as_buffer().to_pybytes())), key=lambda e: e[:3])
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*run), types)] if run else
                                      [pa.array([], t) for t in types], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(indexed, ENTRY)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next entry costs one path."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * max(len(runs), 1)
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        if self.at[a] == len(self.runs[a]):
            return False
        return self.at[b] == len(self.runs[b]) or self.runs[a][self.at[a]] < self.runs[b][self.at[b]]

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            if self._before(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """(run, place in the run) of all entries in order."""
        for _ in range(sum(map(len, self.runs))):
            run = self.losers[0]
            yield run, self.at[run]
            self.at[run] += 1
            self._play(run)


def merge_runs(entries: DataFrame, *, entries_per_range: int = 200_000) -> DataFrame:
    """All index entries in order of URL key, time and page, over partitions and within them.

    The entries are stored first, so the archives are read only once. Each task merges a range of
    about ``entries_per_range`` entries, however many there are in all. Ranges end between any two
    captures, so a URL with very many captures is spread as well.
    """
    path = fresh_dir(entries.sparkSession, "capture-runs")
    entries.write.parquet(path)
    entries = entries.sparkSession.read.parquet(path)
    ranges = entries.count() // entries_per_range + 1
    key = ["url_key", "captured_at", "page_id"]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(b) if (b := list(batches)) else None
        if table is None or not table.num_rows:
            return
        archive = table.column("archive").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], archive[1:] != archive[:-1]]))
        keys = list(zip(*(table.column(c).to_pylist() for c in key)))
        runs = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
        yield from table.take(pa.array([starts[run] + i for run, i in LoserTree(runs)])).combine_chunks().to_batches()

    return entries.repartitionByRange(ranges, *key).sortWithinPartitions("archive", *key).mapInArrow(merged, ENTRY)
