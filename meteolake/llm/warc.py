"""Web archives: WARC records in Zstandard files with a dictionary, written and read by Spark.

A file opens with a skippable frame that holds its dictionary.  Each record is a frame of its own,
so a reader can start at any record.  Spark's text writer puts an empty skippable frame after every
row, which Zstandard readers pass over, so the files land on whatever file system the path names.

Pages with equal payloads are stored once: the one with the largest id is a ``response`` record, the
others are ``revisit`` records that refer to it.  Null payloads count as empty, null URLs as unknown.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC, EMPTY_FRAME = b"\x5d\x2a\x4d\x18", b"\x50\x2a\x4d\x18\0\0\0\0"
#: Sizes of the dictionary and of the opening pages it is trained on.
DICTIONARY_BYTES, SAMPLE_BYTES, SAMPLE_PAGES = 32 << 10, 2 << 20, 200
DATE = "2024-01-01T00:00:00Z"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few pages, or too much alike: their text itself serves
        return b"".join(samples)[:DICTIONARY_BYTES]


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    name = lambda i: "" if i is None else str(i)
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name(page_id)}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", f"X-Payload-Length: {len(html)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        html = b""
    head += ["Content-Type: text/html", f"Content-Length: {len(html)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + html + b"\r\n\r\n"


def _frames(pages: Iterator[tuple], date: str) -> Iterator[bytes]:
    """The frames of one archive: the dictionary, then the records."""
    opening, size = [], 0
    for page in pages:
        opening.append(page)
        size += len(page[2])
        if size >= SAMPLE_BYTES or len(opening) >= SAMPLE_PAGES:
            break
    dictionary = _dictionary([p[2] for p in opening if p[2]])
    yield DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
    pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True)
    for page in itertools.chain(opening, pages):
        yield pack.compress(_record(*page, date))


def write_archives(pages: DataFrame, path: str, date: str = DATE) -> None:
    """Write ``page_id``, ``url`` and ``html`` of all rows as archives into the new folder ``path``.

    The same page twice (equal id and payload) gives two response records.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")).withColumn("digest", F.sha1("html"))
    first = pages.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    pages = (pages.join(first, "digest")
             .select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")).alias("refers_to")))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(x.as_py() for x in row) for b in batches for row in zip(*b.columns, strict=True))
        for row in rows:
            frames = _frames(itertools.chain([row], rows), date)
            while some := list(itertools.islice(frames, 100)):
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["frame"])

    frames = pages.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME.decode()).text(path)


def _parse(record: bytes, where: str) -> tuple:
    head, _, body = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != "WARC/1.1" or body[length:] != b"\r\n\r\n":
        raise ValueError(f"{where}: a record's version or length is wrong: {head[:200]!r}")
    name = lambda key: int(x) if (x := fields.get(key, "")[len("<urn:page:"):-1]) else None
    kind, digest, payload = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), body[:length]
    return name("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, name("WARC-Refers-To"), digest, int(fields["X-Payload-Length"]), payload


def _records(archive: bytes, where: str) -> Iterator[tuple]:
    view, at, unpack = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            end = at + 8 + int.from_bytes(view[at + 4:at + 8], "little")
            if bytes(view[at:at + 4]) == DICTIONARY_MAGIC and end > at + 8:
                if at:
                    raise ValueError(f"{where}: the dictionary doesn't lead the file")
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:end])))
            at = end
            continue
        frame = unpack.decompressobj()
        size = zstandard.frame_content_size(view[at:at + 18])
        parts, end = [], at
        while not frame.eof:
            if end >= len(view):
                raise ValueError(f"{where}: the last frame is cut off")
            parts.append(frame.decompress(view[end:end + (64 << 10)]))
            end += 64 << 10
        record = b"".join(parts)
        if size >= 0 and len(record) != size:
            raise ValueError(f"{where}: a frame of {size} bytes gave {len(record)}")
        yield _parse(record, where)
        at = min(end, len(view)) - len(frame.unused_data)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder.  A damaged archive raises an error.

    Of revisits the payload is empty, while digest and ``payload_bytes`` are those of the full one.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, content in zip(*batch.columns, strict=True):
                records = _records(content.as_buffer(), where.as_py())
                while some := list(itertools.islice(records, 500)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD)
