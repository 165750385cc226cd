"""Web archives: WARC records in Zstandard frames with a dictionary per file.

A file starts with a skippable frame that holds the dictionary, followed by one
frame per record.  Spark's text writer lays the frames down, so files appear
only when their task commits and on any file system; its line separator is an
empty skippable frame, which every reader passes over.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators.joins import broadcast_if_small
from decanter.session import ship_package

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
# Payload bytes per archive; readers take one archive as a whole.
ARCHIVE_BYTES = 32 << 20
# Each file's dictionary is trained on its first records.
DICTIONARY_BYTES = 16 << 10
DICTIONARY_RECORDS = 200
REVISIT_MIN_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 64 << 10

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary, problem string")


def encode_record(key: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC response, or a revisit without payload when ``first`` names the page that holds it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first is not None else http + payload
    name = "" if key is None else key
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe='%/:?#[]@!$&()*+,;=~')}", f"WARC-Payload-Digest: sha256:{digest}"]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _encode(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """A task's archive: the dictionary frame, then a frame per record."""
    def records() -> Iterator[bytes]:
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                for row in part.to_pylist():
                    yield encode_record(row["key"], row["url"], row["payload"], row["digest"], row["first"], date)

    def frames() -> Iterator[bytes]:
        rest = records()
        head = [r for _, r in zip(range(DICTIONARY_RECORDS), rest)]
        if not head:
            return
        compressor = zstandard.ZstdCompressor()
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, head)
            content = dictionary.as_bytes()
            yield DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content
            compressor = zstandard.ZstdCompressor(dict_data=dictionary)
        except zstandard.ZstdError:  # too few or too uniform records to learn from
            pass
        for record in head:
            yield compressor.compress(record)
        for record in rest:
            yield compressor.compress(record)

    for frame in frames():
        yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page as a WARC record into archives under a new ``path``.

    Of records with equal payloads of at least 100 bytes, the one with the
    smallest key is the response and the others revisit it; repeated rows of
    that key are all responses.  A null payload is empty, a null URL or key is
    left blank.  ``date`` is the capture date; pages carry none of their own.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= REVISIT_MIN_BYTES
    firsts = (rows.where(large & F.col("key").isNotNull()).groupBy("digest").agg(F.min("key").alias("smallest"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "smallest"))
    total = rows.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    archives = max(1, math.ceil(total / ARCHIVE_BYTES))
    marked = (rows.join(broadcast_if_small(firsts), "digest", "left")
              .withColumn("first", F.when(~F.col("smallest").eqNullSafe(F.col("key")), F.col("smallest"))).drop("smallest")
              .repartition(archives, F.xxhash64("key", "url")))
    frames = marked.mapInArrow(lambda batches: _encode(batches, date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def _frames(data: bytes) -> Iterator[tuple[bytes | None, str | None]]:
    """Records of an archive as (content, None); (None, problem) and an end where it breaks off."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic = data[at:at + 4]
        if len(data) >= at + 8 and magic[1:] == DICTIONARY_MAGIC[1:] and magic[0] >> 4 == 5:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if end > len(data):
                yield None, "skippable frame is cut off"
                return
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = data[at + 8:end]
                if content[:4] == FRAME_MAGIC:  # the dictionary may itself be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at = end
            continue
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof and at < len(data):
                parts.append(frame.decompress(data[at:at + READ_BYTES]))
                at = min(len(data), at + READ_BYTES) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield None, f"frame cannot be decoded: {error}"
            return
        if not frame.eof:
            yield None, "frame is cut off"
            return
        yield b"".join(parts), None


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def decode_record(record: bytes) -> dict:
    """The fields of :data:`RECORDS` but ``payload`` decoded from one record; ``problem`` names the first fault."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    out = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
           "payload_digest": None, "payload_bytes": None, "payload": None, "problem": None}
    length = fields.get("content-length", "")
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if n not in fields]
    if not re.match(rb"WARC/1\.\d(\r\n|$)", head):
        out["problem"] = "not a WARC record"
    elif missing:
        out["problem"] = f"missing {missing[0]}"
    elif not length.isdecimal() or rest[int(length):] != b"\r\n\r\n":
        out["problem"] = "block length differs from content-length"
    if out["problem"]:
        return out
    block = rest[:int(length)]
    payload, declared = block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        declared = _headers(http).get("content-length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if out["record_type"] == "revisit":
        return out | {"payload_digest": digest, "payload_bytes": int(declared) if declared and declared.isdecimal() else None}
    actual = hashlib.sha256(payload).hexdigest()
    if declared is not None and declared != str(len(payload)):
        out["problem"] = "payload length differs from the HTTP header"
    elif re.fullmatch("[0-9a-f]{64}", digest) and digest != actual:
        out["problem"] = "payload differs from its digest"
    return out | {"payload_digest": actual, "payload_bytes": len(payload), "payload": payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, checked; see :data:`RECORDS`.

    ``problem`` is null for sound records.  An archive that breaks off gives its
    records up to there and one row with the problem.  Revisits have the digest
    and length of the payload they refer to but no payload.  ``payloads=False``
    checks payloads without returning them.
    """
    ship_package(spark)
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (column.split() for column in RECORDS.split(", "))])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for record, problem in _frames(archive.as_py()):
                    row = decode_record(record) if record is not None else {"problem": problem}
                    held.append(row if payloads else row | {"payload": None})
                    size += len(record or b"") if payloads else 1000
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(decode, RECORDS)
