"""Web archives whose records are compressed one by one with a shared dictionary.

Each file starts with a skippable Zstandard frame that holds the dictionary,
built from a sample of the archived pages; each record follows as a frame of its
own.  Spark's text writer stores the frames, so files reach any file system that
Spark does and appear only when their task succeeds.  The line feed that it puts
after each frame is the content of a one-byte skippable frame, which every
Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.tables import map_batches, read_table, record_batch
from tablewise.workspace import scratch_path

DICTIONARY_FRAME = 0x184D2A5D
LINE_FEED_FRAME = struct.pack("<II", 0x184D2A50, 1)  # its one byte is the writer's line feed

#: Payloads below this size are stored again rather than referred to.
SMALLEST_REVISIT = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
RECORD_BATCH = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def build_dictionary(pages: DataFrame, samples: int = 1000, sample_chars: int = 8192, size: int = 65536) -> bytes:
    """A compression dictionary from at most ``samples`` records, chosen by the hash of their id.

    Too few or too uniform records to train on give a dictionary of their plain content.
    """
    import zstandard

    ids = [r[0] for r in pages.select("page_id").where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(samples).collect()]
    chosen = pages.where(F.col("page_id").isin(ids)).select(F.substring("html", 1, sample_chars)).limit(samples).collect()
    texts = sorted(r[0].encode() for r in chosen if r[0])
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:size]


def with_originals(pages: DataFrame) -> DataFrame:
    """Add digest and refers_to: the page with the same payload that is stored in full, or null.

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes, the page with the
    largest id is stored.  Only ids and digests are grouped and joined.
    """
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    digests = pages.where(F.octet_length("html") >= SMALLEST_REVISIT).select("page_id", "digest")
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(originals, "digest").where("page_id <> refers_to").dropDuplicates(["page_id", "digest"])
    return pages.join(revisits, ["page_id", "digest"], "left")


def _page_uri(page_id) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def record_bytes(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_page_uri(page_id)}",
               f"WARC-Date: {date}", f"WARC-Target-URI: {address}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_page_uri(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", level: int = 6) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into the folder ``path``.

    A null html is an empty payload and a null url an empty address.  Other
    columns are ignored; an empty table gives no records.
    """
    import zstandard

    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    content = build_dictionary(pages)

    def compress(batches):
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary)
        first = [struct.pack("<II", DICTIONARY_FRAME, len(content)) + content + LINE_FEED_FRAME] if content else []
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")))
            frames = first + [compressor.compress(record_bytes(i, url, html.encode(), digest, ref, date)) + LINE_FEED_FRAME
                              for i, url, html, digest, ref in rows]
            first = []
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    records = with_originals(pages).select("page_id", "url", "html", "digest", "refers_to")
    map_batches(records, compress, "frame binary").select(F.col("frame").cast("string")).write.text(path)


def records_of(archive: bytes, payloads: bool):
    """Rows of RECORD_SCHEMA of one archive file."""
    import zstandard

    magic, size = struct.unpack("<II", archive[:8]) if len(archive) >= 8 else (0, 0)
    dictionary = zstandard.ZstdCompressionDict(archive[8: 8 + size]) if magic == DICTIONARY_FRAME else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True), 1 << 20)

    def headers():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    while record := headers():
        start = stream.tell()
        size = int(record["content-length"])
        http = headers()
        payload = stream.read(size - (stream.tell() - start))
        stream.read(4)
        kind = record["warc-type"]
        if kind == "response":
            n_bytes, digest = len(payload), hashlib.sha1(payload).hexdigest()
        else:
            n_bytes = int(http["content-length"])
            digest = base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex()
        yield (_page_of(record["warc-record-id"]), record["warc-target-uri"], n_bytes, digest, kind,
               _page_of(record.get("warc-refers-to")), payload if payloads and kind == "response" else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Records of all archives below ``path``; digests and sizes of responses are taken from their payload."""

    def read(batches):
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for row in records_of(archive.as_py(), payloads):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield record_batch(rows, RECORD_BATCH)
                        rows = []
                yield record_batch(rows, RECORD_BATCH)

    return map_batches(spark.read.format("binaryFile").load(path).select("content"), read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what reading the archives back shows of each."""
    path = scratch_path(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
