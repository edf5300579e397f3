"""Web archives with a shared compression dictionary, each payload stored once.

An archive begins with a skippable frame (magic number 0x184D2A5D) that holds a Zstandard dictionary;
each WARC record after it is a frame of its own, so any record can be read alone.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.llm.batches import text_slices
from meshlake.llm.stores import open_store
from meshlake.plans.storage import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 112_640
# Pages that the dictionary is trained on, and the longest that serves for it.
SAMPLE_PAGES = 1_000
SAMPLE_PAGE_BYTES = 65_536
ARCHIVE_BYTES = 1 << 30

def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with sha1 (hexadecimal) and response_id.

    Of pages with equal payloads, the one with the largest page_id is the response; response_id names
    it on the others and is null on itself. Rows that repeat that page_id are responses too. A page
    without an id is a revisit if any page with its payload has one.
    """
    # Only digests and ids are aggregated; the second digest keeps forged SHA-1 twins apart.
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumns({"sha1": F.sha1(F.col("html").cast("binary")), "twin": F.xxhash64("html")})
    newest = keyed.groupBy("sha1", "twin").agg(F.max("page_id").alias("newest"))
    joined = keyed.join(newest, ["sha1", "twin"])
    return joined.select("page_id", "url", "html", "sha1", F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest")).alias("response_id"))


def train_dictionary(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> bytes:
    """A Zstandard dictionary learned from a bounded sample of the pages; empty if they are too few."""
    html = F.col("html").cast("string")
    # Payloads are drawn by their hashes, so only about as many as are wanted leave the scan.
    drawn = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < sample_pages
    fit = pages.select(html.alias("html")).where(F.octet_length("html").between(1, SAMPLE_PAGE_BYTES) & drawn).distinct()
    sample = [r["html"].encode() for r in fit.orderBy(F.xxhash64("html"), "html").limit(sample_pages).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def _record(kind: str, name: str, date: str, digest: str, size: int, payload: bytes, url: str | None, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": date, "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v) + "\r\n"
    return head.encode() + http + payload + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, dictionary: bytes, archive_bytes: int = ARCHIVE_BYTES, written_at: dt.datetime | None = None
) -> DataFrame:
    """Write a record for each row of ``mark_revisits`` to archives in ``folder``.

    A response holds its payload, a revisit only the headers, and both the date ``written_at`` (in UTC; now, unless
    given). Returns the archives: archive, records.
    Each attempt of a task writes files of its own, and only those of finished tasks are listed.
    """
    store, path = open_store(folder)
    store.create_dir(path)
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)
    date = f"{written_at or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        learned = shared.value
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(learned) if learned else None).compress
        sink, name, records, done = None, "", 0, []
        for part, texts in text_slices(batches, "html"):
            others = (part.column(c).to_pylist() for c in ("page_id", "url", "sha1", "response_id"))
            for html, page_id, url, sha1, response_id in zip(texts, *others):
                if sink is None:
                    name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
                    sink = store.open_output_stream(f"{path}/{name}", compression=None)
                    sink.write(struct.pack("<II", DICTIONARY_MAGIC, len(learned)) + learned)
                payload, digest = html.encode(), base64.b32encode(bytes.fromhex(sha1)).decode()
                revisit = response_id is not None
                sink.write(pack(_record("revisit" if revisit else "response", "" if page_id is None else str(page_id), date, digest, len(payload),
                                        b"" if revisit else payload, url, str(response_id) if revisit else None)))
                records += 1
                if sink.tell() >= archive_bytes:
                    sink.close()
                    done.append({"archive": name, "records": records})
                    sink, records = None, 0
        if sink:
            sink.close()
            done.append({"archive": name, "records": records})
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("archive", pa.string()), ("records", pa.int64())]))

    listed = scratch_path(pages.sparkSession, "archive-list")
    pages.mapInArrow(write, "archive string, records long").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


def read_records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The records of one archive: WARC headers, HTTP headers and payload."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    learned = source.read(size)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
    rest = b""
    while True:
        frame, part = unpack.decompressobj(), []
        while not frame.eof:
            rest = rest or source.read(1 << 20)
            if not rest:
                if part:
                    raise ValueError("the archive ends inside a record")
                return
            part.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        head, _, block = b"".join(part).partition(b"\r\n\r\n")
        http, _, payload = block.partition(b"\r\n\r\n")
        fields = (dict(line.split(": ", 1) for line in h.decode().split("\r\n")[1:] if ": " in line) for h in (head, http))
        yield *fields, payload[:-4]


_READ = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("html", pa.string()),
])


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(archives: DataFrame, folder: str, with_html: bool = True) -> DataFrame:
    """The records of the listed archives: page_id, payload_bytes, payload_digest (base32 SHA-1),
    record_type, refers_to (the response's page_id on a revisit), url and html (null on revisits, and
    everywhere unless ``with_html``). A response's size and digest are computed from its payload."""
    from hashlib import sha1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                for head, http, payload in read_records(source):
                    response = head["WARC-Type"] == "response"
                    rows.append({
                        "page_id": _page(head["WARC-Record-ID"]), "payload_bytes": len(payload) if response else int(http["Content-Length"]),
                        "payload_digest": base64.b32encode(sha1(payload).digest()).decode() if response else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": head["WARC-Type"], "refers_to": _page(head.get("WARC-Refers-To")), "url": head.get("WARC-Target-URI"),
                        "html": payload.decode() if response and with_html else None,
                    })
                    held += len(payload) if with_html else 0
                    if len(rows) == 10_000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema=_READ)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_READ)

    # As many tasks as archives; without a number, Spark would join tasks with so few rows.
    return archives.repartition(max(archives.count(), 1), "archive").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
    )
