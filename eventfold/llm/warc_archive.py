"""Web pages as WARC archives with a two-level capture index.

Each page becomes a WARC/1.1 record.  Of pages with the same large payload one is
written in full and the others as revisits of it.  The index lists every record
by its reversed-host URL key, sorted, in compressed blocks; a sparse directory
holds each block's first key.  A look-up searches the directory by bisection,
reads the blocks that can hold the key, and then only the record's own bytes.

Archives are written by Spark's text writer, whose line separator is the blank
lines that end a record, so they can lie in any file system Spark writes to.

Cases: null html is an empty payload.  A null URL leaves the target out and has
an empty key; white space and control characters in a URL are percent-encoded.
Rows that repeat a ``page_id`` are each written.  Columns beside ``page_id``,
``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.tables import store

#: Payloads of at least so many bytes are written once.
REVISIT_BYTES = 1000
#: Records of one archive file, which is read whole when an archive is scanned.
FILE_RECORDS = 2000
#: Index lines of one compressed block.
BLOCK_LINES = 3000
_END = "\r\n\r\n"
_PAGE = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url_key string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, file string, offset long, length long")


@dataclass(frozen=True)
class CaptureIndex:
    """Blocks of index lines (block, first_key, last_key, lines), and their directory without the lines."""

    blocks: DataFrame
    directory: DataFrame


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per page to the new folder ``path``.

    Among equal payloads of at least ``revisit_bytes`` bytes the page with the
    largest id is the response that the others revisit.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("_payload"), F.octet_length(payload).alias("_bytes"),
                        F.sha1(payload.cast("binary")).alias("_digest"))
    repeated = store(rows.where(F.col("_bytes") >= revisit_bytes).groupBy(F.col("_digest").alias("_same"))
                         .agg(F.max("page_id").alias("_response"), F.count(F.lit(1)).alias("_times"))
                         .where("_times > 1").drop("_times"), "repeated-payloads")
    joined = rows.join(repeated, F.col("_digest") == F.col("_same"), "left")
    revisit = F.col("page_id") != F.col("_response")
    (joined.select(_record(F.coalesce(revisit, F.lit(False))).alias("value"))
           .write.option("lineSep", _END).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _record(revisit: Column) -> Column:
    """Headers and block of a record, without the blank lines that end it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    F.lit("Content-Length: "), F.col("_bytes").cast("string"), F.lit(_END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("_payload")))
    # percent-encodes what would end a header line
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    empty = F.lit("")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col("page_id").cast("string"), empty),
                                        F.lit(">"))),
        F.coalesce(line("WARC-Target-URI", url), empty), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(_REVISIT)),
                                 line("WARC-Refers-To", F.concat(F.lit(f"<{_PAGE}"), "_response", F.lit(">")))))
         .otherwise(empty),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive with its file, offset and length.

    The digest is taken from the bytes that were read; a revisit has none of its
    own and keeps the one it was written with.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url_key", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                records = [dict(r, file=name) for r in parse_records(memoryview(content.as_buffer()))]
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(scan, _RECORD)


def parse_records(data: memoryview) -> Iterator[dict]:
    """The records in the bytes of an archive file, found by their lengths."""
    at = 0
    while at < len(data):
        head = bytes(data[at:at + 16384])
        while (end := head.find(b"\r\n\r\n")) < 0:
            head = bytes(data[at:at + 2 * len(head)])
        fields = dict(line.split(": ", 1) for line in head[:end].decode().split("\r\n")[1:])
        size = end + 4 + int(fields["Content-Length"])
        block = data[at + end + 4:at + size]
        http = bytes(block[:1024])
        body = http.index(b"\r\n\r\n") + 4
        page = fields["WARC-Record-ID"][len(_PAGE) + 1:-1]
        revisited = fields.get("WARC-Refers-To")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        yield {"page_id": int(page) if page else None, "url_key": url_key(fields.get("WARC-Target-URI")),
               "record_type": fields["WARC-Type"],
               "refers_to": int(revisited[len(_PAGE) + 1:-1]) if revisited else None,
               "payload_digest": digest if revisited else hashlib.sha1(block[body:]).hexdigest(),
               "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisited else len(block) - body,
               "offset": at, "length": size}
        at += size + len(_END)


def url_key(url: str | None) -> str:
    """A URL with its host reversed, ``org,example,www)/path?query``, so that a domain's captures lie together."""
    parts = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)", url or "", re.I)
    if not parts:
        return (url or "").lower()
    return f"{','.join(reversed(parts[1].lower().strip('.').split('.')))}){parts[2] or '/'}"


def build_index(records: DataFrame, lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort the records by URL key into compressed blocks and take the directory from them."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys = [], []

        def block() -> pa.RecordBatch:
            packed = zlib.compress("\n".join(held).encode())
            return pa.RecordBatch.from_pydict({"first_key": [keys[0]], "last_key": [keys[-1]], "lines": [packed]})

        for batch in batches:
            for row in batch.to_pylist():
                place = (row["page_id"], row["file"], row["offset"], row["length"])
                held.append("\t".join([row["url_key"], *("" if x is None else str(x) for x in place)]))
                keys.append(row["url_key"])
                if len(held) == lines:
                    yield block()
                    held.clear(), keys.clear()
        if held:
            yield block()

    # the place in the archive splits a host or URL that has very many captures
    order = ["url_key", "file", "offset"]
    sorted_ = (records.select("page_id", "url_key", "file", "offset", "length")
                      .repartitionByRange(*order).sortWithinPartitions(*order))
    blocks = sorted_.mapInArrow(compress, "first_key string, last_key string, lines binary")
    blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()), "capture-blocks")
    return CaptureIndex(blocks, store(blocks.select("first_key", "last_key", "block"), "capture-directory"))


def index_lines(blocks: DataFrame) -> DataFrame:
    """(url_key, page_id, file, offset, length) of every line in the blocks."""
    @F.arrow_udf("string")
    def inflated(packed: pa.Array) -> pa.Array:
        return pa.array([zlib.decompress(x).decode() for x in packed.to_pylist()], pa.string())

    text = inflated(F.col("lines"))
    parts = blocks.select(F.explode(F.split(text, "\n")).alias("line")).select(F.split("line", "\t").alias("p"))
    number = lambda i: F.when(F.col("p")[i] != "", F.col("p")[i]).cast("long")
    return parts.select(F.col("p")[0].alias("url_key"), number(1).alias("page_id"), F.col("p")[2].alias("file"),
                        number(3).alias("offset"), number(4).alias("length"))


def archived_pages(records: DataFrame, index: CaptureIndex) -> DataFrame:
    """The record that lies where each line of the index says, for all lines."""
    lines = index_lines(index.blocks).select(F.col("file").alias("_file"), F.col("offset").alias("_offset"))
    return (lines.join(records, (F.col("file") == F.col("_file")) & (F.col("offset") == F.col("_offset")))
                 .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


class CaptureLookup:
    """Finds single captures: the sparse directory is held, blocks and records are read on demand."""

    def __init__(self, index: CaptureIndex):
        self.index = index
        # one row for BLOCK_LINES captures
        self.directory = sorted(tuple(r) for r in index.directory.collect())

    def captures(self, url: str) -> list[tuple[int | None, bytes]]:
        """(page_id, record) of each capture of a URL, in no particular order."""
        key = url_key(url)
        low, high = 0, len(self.directory)
        while low < high:  # the first block that ends at or after the key
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.directory[middle][1] < key else (low, middle)
        blocks = []
        while low < len(self.directory) and self.directory[low][0] <= key:
            blocks.append(self.directory[low][2])
            low += 1
        if not blocks:
            return []
        lines = index_lines(self.index.blocks.where(F.col("block").isin(blocks))).where(F.col("url_key") == key)
        return [(r["page_id"], self._range(r["file"], r["offset"], r["length"])) for r in lines.collect()]

    def _range(self, file: str, offset: int, length: int) -> bytes:
        spark = self.index.blocks.sparkSession
        jvm = spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(offset)
            return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
        finally:
            stream.close()
