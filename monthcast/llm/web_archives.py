"""Web pages as WARC archives, written and read by Spark.

An oversized payload is streamed as several records: the first and its numbered
continuations.  Each carries the digest of the payload up to its end, so that a
reader checks every chunk as it comes and never holds a whole payload.  A page
whose payload another record already has is written as a revisit of it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.storage import new_folder

#: Bytes of payload in one record, at most.
CHUNK = 1 << 18
#: Records in one archive file, at most; with CHUNK it bounds the file.
RECORDS_PER_FILE = 256
#: Payloads under so many bytes are written again rather than referred to.
LEAST_REVISITED = 1000
CAPTURED = "2024-01-01T00:00:00Z"

_GAP = "\r\n\r\n"


class DamagedArchive(ValueError):
    """A record's bytes are not those that were written."""


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (html, null as empty), its SHA-1 ``digest`` and length ``n``, and ``refers_to``.

    Of equal payloads of LEAST_REVISITED bytes or more, the largest page_id is
    the original and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).cast("long").alias("n"))
    originals = (rows.where(F.col("n") >= LEAST_REVISITED).groupBy("digest", "n")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return rows.join(originals, ["digest", "n"], "left").withColumn("refers_to", refers).drop("original")


def _chunks(payload: memoryview) -> Iterator[memoryview]:
    """Pieces of at most CHUNK bytes that end between characters; an empty payload is one piece."""
    at = 0
    while len(payload) - at > CHUNK:
        end = at + CHUNK
        while payload[end] & 0xC0 == 0x80:
            end -= 1
        yield payload[at:end]
        at = end
    yield payload[at:]


def _records(page_id: int, url: str | None, payload: memoryview, digest: str, refers_to: int | None,
             captured: str) -> Iterator[bytes]:
    """The records of one page, without the gap after each."""
    name = lambda page, chunk: f"<urn:page:{page}:{chunk}>"
    running, total = hashlib.sha1(), len(payload)
    chunks = [payload[:0]] if refers_to is not None else _chunks(payload)
    done = 0
    for number, chunk in enumerate(chunks, 1):
        running.update(chunk)
        done += len(chunk)
        kind = "continuation" if number > 1 else "response" if refers_to is None else "revisit"
        head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name(page_id, number)}", f"WARC-Date: {captured}",
                f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {total}", f"WARC-Segment-Number: {number}",
                f"WARC-Running-Digest: sha1:{running.hexdigest()}"]
        if url:
            head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
        if number > 1:
            head.append(f"WARC-Segment-Origin-ID: {name(page_id, 1)}")
        if number > 1 and done == total:
            head.append(f"WARC-Segment-Total-Length: {total}")
        if refers_to is not None:
            head += [f"WARC-Refers-To: {name(refers_to, 1)}",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        head += ["Content-Type: text/html", f"Content-Length: {len(chunk)}"]
        yield ("\r\n".join(head) + _GAP).encode() + chunk


def write_archives(pages: DataFrame, folder: str, captured: str = CAPTURED) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to gzipped archives in a new ``folder``.

    ``page_id`` must be unique.  Rows without one cannot be named and are left out;
    other columns are ignored.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (c[i] for c in batch.columns)
                for record in _records(page_id.as_py(), url.as_py(), memoryview(payload.as_buffer()), digest.as_py(),
                                       refers_to.as_py(), captured):
                    held.append(record)
                    size += len(record)
                    if size > 8 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()).cast(pa.string())], names=["value"])
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()).cast(pa.string())], names=["value"])

    rows = with_originals(pages.where("page_id is not null")).select("page_id", "url", "payload", "digest", "refers_to")
    rows.mapInArrow(records, "value string").write.option("lineSep", _GAP).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _parsed(content: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of one gzipped archive, unpacked piece by piece."""
    unpack = zlib.decompressobj(31)
    data = bytearray()

    def fill(size: int) -> bool:
        nonlocal content
        while len(data) < size and not unpack.eof:
            data.extend(unpack.decompress(content, CHUNK))
            content = memoryview(unpack.unconsumed_tail)
            if not content and not unpack.eof:
                data.extend(unpack.flush())
                break
        return len(data) >= size

    while fill(1):
        end = -1
        while end < 0:
            before = len(data)
            end = data.find(_GAP.encode())
            if end < 0 and not fill(before + 1):
                raise DamagedArchive("a record's header does not end")
        lines = data[:end].decode().split("\r\n")
        if lines[0] != "WARC/1.1":
            raise DamagedArchive("a record does not start where it should")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start, length = end + 4, int(fields["Content-Length"])
        if not fill(start + length + 4) or data[start + length:start + length + 4] != _GAP.encode():
            raise DamagedArchive(f"{fields['WARC-Record-ID']} has another length than it says")
        yield fields, bytes(data[start:start + length])
        del data[:start + length + 4]


_CHUNK_ROWS = ("page_id long, chunk int, record_type string, refers_to long, payload_bytes long, payload_digest string, "
               "running_digest string, payload binary")


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record: its page, chunk number, header fields and, if the payload has several chunks, its bytes.

    A payload of one chunk is checked here and its bytes are left out.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _CHUNK_ROWS.split(", ")]
        types = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple[Any, ...]] = []
                for fields, block in _parsed(memoryview(content.as_buffer())):
                    number = lambda field: int(re.fullmatch(r"<urn:page:(-?\d+):\d+>", fields[field])[1])
                    total, kind = int(fields["WARC-Payload-Length"]), fields["WARC-Type"]
                    running = fields["WARC-Running-Digest"].removeprefix("sha1:")
                    whole = len(block) == total or kind == "revisit"
                    if whole and hashlib.sha1(block).hexdigest() != running:
                        raise DamagedArchive(f"{fields['WARC-Record-ID']} has other bytes than were written")
                    rows.append((number("WARC-Record-ID"), int(fields["WARC-Segment-Number"]), kind,
                                 number("WARC-Refers-To") if kind == "revisit" else None, total,
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:") if kind == "revisit" else running,
                                 running, None if whole else block))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                     names=names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _CHUNK_ROWS)


def read_pages(chunks: DataFrame) -> DataFrame:
    """Per page ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Chunks are digested in order, and each one's running digest is checked.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        every = (row for batch in batches for i in range(0, batch.num_rows, 64)
                 for row in zip(*(c.to_pylist() for c in batch.slice(i, 64).columns), strict=True))
        held: list[tuple[Any, ...]] = []
        for page_id, parts in groupby(every, itemgetter(0)):
            digest, done, first = hashlib.sha1(), 0, None
            for part in parts:
                first = first or part
                if part[7] is not None:
                    digest.update(part[7])
                    done += len(part[7])
                    if digest.hexdigest() != part[6]:
                        raise DamagedArchive(f"chunk {part[1]} of page {page_id} is missing or has other bytes than were written")
            if first[7] is not None and done != first[4]:
                raise DamagedArchive(f"page {page_id} ends too early")
            held.append((page_id, first[4], first[5] if first[7] is None else digest.hexdigest(), first[2], first[3]))
            if len(held) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names=names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names=names)

    return chunks.repartition("page_id").sortWithinPartitions("page_id", "chunk").mapInArrow(
        join, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder and return what is read back from them."""
    folder = new_folder(pages, "archives")
    write_archives(pages, folder)
    return read_pages(read_chunks(pages.sparkSession, folder))
