"""WARC archives compressed with Zstandard: one frame per record, one dictionary per archive.

An archive begins with a skippable frame that holds the dictionary of all its
other frames.  Spark's own writers put the archives into any storage that it
can reach, and commit them as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Magic numbers of the leading dictionary frame and of the frame that covers a closing line end.
DICTIONARY_MAGIC, FILLER_MAGIC = 0x184D2A5D, 0x184D2A50
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_type string, page_id bigint, target_uri string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, payload binary"
)


def record_id(page_id: int) -> str:
    """A version 8 UUID that carries the page's number."""
    bits = page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=8 << 76 | bits >> 62 << 64 | 2 << 62 | bits & (1 << 62) - 1)}>"


def page_of(record: str) -> int:
    bits = uuid.UUID(record.removeprefix("<urn:uuid:").removesuffix(">")).int
    found = (bits >> 64 & 3) << 62 | bits & (1 << 62) - 1
    return found - (1 << 64) if found >> 63 else found


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_headers(data: bytes, what: str) -> tuple[str, dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        raise ValueError(f"{what}: no end of headers")
    first, *lines = head.decode().split("\r\n")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"{what}: not a header: {line[:80]!r}")
        headers[name.lower()] = value.strip()
    return first, headers, rest


def parse_record(data: bytes) -> dict:
    """Read one record, checking its version, mandatory headers, both lengths and the payload's digest."""
    version, headers, rest = parse_headers(data, "WARC record")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"unknown version {version[:20]!r}")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in headers:
            raise ValueError(f"no {name} header")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: {len(rest) - 4} bytes where its header says {length}")
    _, http, payload = parse_headers(rest[:length], headers["warc-record-id"])
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    full = headers["warc-type"] == "response"
    size = int(http["content-length"])
    if full and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest) or not full and payload:
        raise ValueError(f"{headers['warc-record-id']}: the payload does not fit its headers")
    refers_to = headers.get("warc-refers-to")
    return {
        "record_type": headers["warc-type"],
        "page_id": page_of(headers["warc-record-id"]),
        "target_uri": headers.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": page_of(refers_to) if refers_to else None,
        "payload": payload if full else None,
    }


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A dictionary for pages like the samples; empty if they are too few to learn from."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(records: DataFrame, path: str, dictionary: bytes = b"", most_bytes: int = 8 << 20) -> None:
    """Write (page_id, url, payload, refers_to) rows as archives of about ``most_bytes`` each below ``path``.

    A row whose ``refers_to`` is set becomes a revisit of that page.  Each
    archive is one row of a text file, since that writer passes bytes through
    unchanged; a last skippable frame covers the line end that it adds.  A
    null payload counts as empty and a null url gets a name from the page.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        head = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        frames, size = [head], 0

        def closed() -> pa.RecordBatch:
            whole = b"".join([*frames, struct.pack("<II", FILLER_MAGIC, 1)])
            return pa.RecordBatch.from_arrays([pa.array([whole], pa.binary())], ["archive"])

        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                frames.append(pack.compress(format_record(row[0], row[1], row[2] or b"", row[3], date)))
                size += len(frames[-1])
                if size >= most_bytes:
                    yield closed()
                    frames, size = [head], 0
        if size:
            yield closed()

    rows = records.select("page_id", "url", F.col("payload").cast("binary"), "refers_to")
    files = rows.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of one archive: its dictionary first, then frame after frame."""
    import zstandard

    at, known = 0, None
    magic, length = struct.unpack_from("<II", archive) if len(archive) >= 8 else (0, 0)
    if magic == DICTIONARY_MAGIC:
        at = 8 + length
        content = archive[8:at]
        if content[:4] == FRAME_MAGIC:  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known = zstandard.ZstdCompressionDict(content)
    unpack = zstandard.ZstdDecompressor(dict_data=known)
    view = memoryview(archive)
    while at < len(archive):
        (magic,) = struct.unpack_from("<I", archive, at)
        if magic & 0xFFFFFFF0 == FILLER_MAGIC:
            at += 8 + struct.unpack_from("<I", archive, at + 4)[0]
            continue
        frame = unpack.decompressobj()
        parts = []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            piece = view[at : at + 65_536]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``content``, a binary column, as one row each.

    A damaged archive or record fails the job with the record's name.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema(
            [
                ("record_type", pa.string()),
                ("page_id", pa.int64()),
                ("target_uri", pa.string()),
                ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
                ("refers_to", pa.int64()),
                ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for frame in read_frames(content.as_py()):
                    rows.append(parse_record(frame) | ({} if with_payload else {"payload": None}))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kind)

    return archives.select("content").mapInArrow(records, RECORDS)


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """(page_id, url, payload, refers_to) of every page (page_id, url, html).

    Of pages with equal html of at least ``least`` bytes, that with the
    largest page_id keeps it, and the others refer to it.  Copies are matched
    by digest as ids alone; the pages themselves are dealt out by page_id, so no
    task gets all copies of a page.  A page without a page_id cannot be named in
    an archive and is left out.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.filter("page_id is not null").select("page_id", "url", payload.alias("payload"))
    large = own.filter(F.octet_length("payload") >= least).select("page_id", F.sha1("payload").alias("digest"))
    groups = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    copies = large.join(groups.drop("n"), "digest").filter("page_id != refers_to").select("page_id", "refers_to").distinct()
    return own.join(copies, "page_id", "left").select("page_id", "url", "payload", "refers_to")


def dictionary_for(pages: DataFrame, samples: int = 300, most_bytes: int = 65_536) -> bytes:
    """Train on a few hundred pages of up to ``most_bytes``, drawn by a hash of page_id.

    The hashes alone decide which pages are drawn, so only those pages' texts
    reach the driver.
    """
    usable = pages.filter(F.octet_length("html").between(1, most_bytes)).withColumn("draw", F.xxhash64("page_id"))
    last = usable.select("draw").orderBy("draw").limit(samples).agg(F.max("draw")).first()[0]
    rows = usable.filter(F.col("draw") <= F.lit(last)).select(F.col("html").cast("binary").alias("html")).limit(samples)
    return train_dictionary([bytes(r.html) for r in rows.collect()])
