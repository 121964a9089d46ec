"""Web archives of crawled pages: dictionary-compressed WARC files, written and read back.

Each file is a sequence of Zstandard frames, one per record, so single records can be read alone.
A dictionary built from the file's first records stands in a skippable frame before them.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import new_folder, stored

DICTIONARY_FRAME = 0x184D2A5D
# A dictionary's size, and the record bytes at a file's beginning that it is built from.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
FILE_BYTES = 256 << 20
# Smaller payloads are always stored whole: a reference to another record would not be shorter.
REVISIT_BYTES = 100
READ_BYTES = 1 << 20


def _record(page_id, url: str | None, payload: bytes, digest: str, size: int, refers_to) -> bytes:
    """A WARC response record, or a revisit record, which has the response's headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (b"" if refers_to is not None else payload)
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
               f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url or '')}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def _dictionary(sample: list[bytes]):
    """A dictionary for records like ``sample``, or None where there are too few to build one."""
    import zstandard

    size = min(DICTIONARY_BYTES, sum(map(len, sample)) // 10)
    try:
        return zstandard.train_dictionary(size, sample, k=200, d=8) if len(sample) >= 8 and size >= 1024 else None
    except zstandard.ZstdError:
        return None


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        import zstandard

        records = (_record(*row.values()) for batch in batches for i in range(0, batch.num_rows, 64)
                   for row in batch.slice(i, 64).to_pylist())
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        while True:
            sample, size = [], 0
            for record in records:
                sample.append(record)
                size += len(record)
                if size >= SAMPLE_BYTES:
                    break
            if not sample:
                return
            # A repeated attempt of a lost task writes another file; only files named by the rows that
            # the successful attempt returns are ever read.
            name, written = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
            dictionary = _dictionary(sample)
            pack = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
            with store.open_output_stream(name, compression=None) as out:
                if dictionary is not None:
                    data = dictionary.as_bytes()
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
                count = len(sample)
                for record in sample:
                    written += out.write(pack(record))
                while written < FILE_BYTES and (record := next(records, None)) is not None:
                    written += out.write(pack(record))
                    count += 1
            yield pa.RecordBatch.from_pydict({"file": [name.rsplit("/", 1)[1]], "records": [count], "bytes": [written]})
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as WARC files into ``folder``, a URI that all executors reach.

    ``pages`` has page_id, url and html; null html is an empty payload.  Of pages with equal payloads
    of at least ``REVISIT_BYTES`` bytes, the one with the smallest page_id is stored whole and the
    others refer to it; rows without a page_id are stored whole, and so are repeats of that row.
    Returns one row per file: ``file``, ``records`` and compressed ``bytes``.  The payloads are shuffled
    once, by digest, and a digest that many pages share is split over tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                          F.length(payload).cast("long").alias("size"))
    shared = (hashed.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1").drop("copies"))
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    records = hashed.join(shared, "digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"), "digest", "size",
        refers_to.alias("refers_to"))
    return stored(records.mapInArrow(_write(folder), "file string, records long, bytes long"), "archive-files")


def _frames(source) -> Iterator[bytes]:
    """The decompressed frames of an archive, read in bounded pieces."""
    import zstandard

    head, dictionary = source.read(8), None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        dictionary, head = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", head)[1])), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    data, frame, pieces = head, unpacker.decompressobj(), []
    while data or (data := source.read(READ_BYTES)):
        pieces.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(pieces)
            data, frame, pieces = frame.unused_data, unpacker.decompressobj(), []
    if any(pieces):
        raise ValueError("an archive ends inside a record")


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    number = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], payload.decode(), size, digest, fields["WARC-Type"], number("WARC-Refers-To"))


def read_archives(files: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives that ``files`` names in ``folder``, one row each.

    Payloads are checked against their digest; a damaged record or file fails the read.
    ``payload`` is empty in revisit records: the record ``refers_to`` names has it.
    """
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    wanted = [i for i, n in enumerate(names) if with_payload or n not in ("payload", "url")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in wanted], names=[names[i] for i in wanted])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for file in (f for b in batches for f in b.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{file}", compression=None) as source:
                for record in _frames(source):
                    rows.append(_parse(record))
                    held += len(record)
                    if held > 8 * READ_BYTES or len(rows) >= 5000:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    spark_kinds = {"page_id": "long", "payload_bytes": "long", "refers_to": "long"}
    return (files.select("file").repartition(F.col("file"))
            .mapInArrow(run, ", ".join(f"{names[i]} {spark_kinds.get(names[i], 'string')}" for i in wanted)))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list every record as the archives hold it."""
    folder = new_folder(spark, "archives")
    files = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archives(files, folder, with_payload=False)
