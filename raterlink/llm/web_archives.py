"""Legacy ARC archives of web pages, converted to WARC.

An ARC file opens with a version block, whose text says which version the file
has.  The version tells the fields of the line before each record:

    1:  URL, IP address, date, content type, length
    2:  URL, IP address, date, content type, result code, checksum, location,
        offset, file name, length

The declared length says where the record ends; what it holds is never searched
for the next one.  Each record becomes a WARC record with the same content:
``response`` where that is an HTTP response, otherwise ``resource``.  Its
identifier is made from the archive's path and the record's place in it, so that
a task that runs again writes the same one; its date comes from the ARC date and
its digests from the content.

Records with equal payloads are stored once: one stays, the others become
``revisit`` records that refer to it and keep only their HTTP headers.

Files are read as lines by Spark's text source and put together again in the
task, so memory holds one record at a time and not a file.  For this, a file has
to be read by one task: gzip it, as archives are, or keep it smaller than
spark.sql.files.maxPartitionBytes.

Lines that are no record header are skipped up to the next one that is.  A
record that the end of its file cuts short is kept, with ``truncated`` true.
An empty folder gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raterlink.config import materialize

ARC_FIELDS = {
    1: ["url", "ip", "date", "content_type", "length"],
    2: ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "file_name", "length"],
}
ARC_PATTERNS = {"url": r"\S.*", "date": r"\d{8,14}", "content_type": r".*?", "length": r"\d+"}
ARC_LINES = {
    version: re.compile(" ".join(f"(?P<{f}>{ARC_PATTERNS.get(f, r'\S+')})" for f in fields).encode() + rb"\s*")
    for version, fields in ARC_FIELDS.items()
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
BATCH_BYTES = 16 << 20

ARC_COLUMNS = (
    "record_id string, url string, ip string, captured_at string, content_type string, http_headers binary, "
    "payload binary, payload_bytes long, payload_sha256 binary, truncated boolean"
)
WARC_COLUMNS = (
    "record_id string, record_type string, url string, captured_at string, refers_to string, http_headers binary, "
    "payload binary, payload_bytes long, payload_sha1 string, truncated boolean"
)


class _File:
    """One archive as a stream of bytes, from the pieces that arrive."""

    def __init__(self, pieces: Iterator[pa.Buffer]):
        self.pieces, self.held, self.at = pieces, b"", 0

    def _more(self, least: int) -> bool:
        """Hold at least ``least`` more bytes, or say that the file has ended."""
        parts, size = [memoryview(self.held)[self.at :]], 0
        for piece in self.pieces:
            parts.append(memoryview(piece))
            size += len(parts[-1])
            if size >= least:
                break
        self.held, self.at = b"".join(parts), 0
        return size > 0

    def line(self) -> bytes:
        """The next line with its end; nothing at the end of the file."""
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self._more(1):
                end = len(self.held) - 1
                break
        start, self.at = self.at, end + 1
        return self.held[start : end + 1]

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes, fewer where the file ends before."""
        missing = n - (len(self.held) - self.at)
        if missing > 0:
            self._more(missing)
        start, self.at = self.at, min(self.at + n, len(self.held))
        return self.held[start : self.at]


def _split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP headers, with the empty line after them, and payload; no headers if it is no HTTP response."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def _iso_date(digits: str) -> str:
    """A date of 8 to 14 digits as WARC writes it; missing digits are zeros."""
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def _arc_records(file: _File, name: str) -> Iterator[tuple]:
    version, place = 1, 0
    while line := file.line():
        found = ARC_LINES[version].fullmatch(line)
        if line.startswith(b"filedesc:"):
            block = file.take(int(line.split()[-1]))
            version = 2 if block.lstrip().startswith(b"2") else 1
        elif found:
            place += 1
            head = {field: value.decode("utf-8", "replace") for field, value in found.groupdict().items()}
            length = int(head["length"])
            block = file.take(length)
            headers, payload = _split_http(block)
            yield (
                f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}", head["url"], head["ip"],
                _iso_date(head["date"]), head["content_type"], headers, payload, len(payload),
                hashlib.sha256(payload).digest(), len(block) < length,
            )


def _warc_records(file: _File, name: str) -> Iterator[tuple]:
    while line := file.line():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := file.line()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        length = int(head.get("content-length", 0))
        block = file.take(length)
        headers, payload = _split_http(block)
        if head.get("warc-type") == "revisit":
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
            payload, sha1 = None, base64.b32decode(digest).hex() if digest else None
            size = int(head["payload-length"]) if "payload-length" in head else None
        else:
            sha1, size = hashlib.sha1(payload).hexdigest(), len(payload)
        yield (
            head.get("warc-record-id", "").strip("<>"), head.get("warc-type"), head.get("warc-target-uri"),
            head.get("warc-date"), head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            headers, payload, size, sha1, len(block) < length,
        )


def _read(spark: SparkSession, path: str, records: Callable[[_File, str], Iterator[tuple]], columns: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.concat("value", F.lit("\n")).cast("binary").alias("line"),
    )
    schema = StructType.fromDDL(columns)
    arrow = pa.schema([
        (f.name, {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}.get(f.dataType.simpleString(), pa.bool_()))
        for f in schema
    ])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """The bytes of each run of lines of one file; they lie side by side in the batch."""
        for batch in batches:
            runs = batch.column("file").dictionary_encode() if batch.num_rows else None
            at = 0
            while at < batch.num_rows:
                code, end = runs.indices[at], batch.num_rows
                if runs.indices[end - 1] != code:
                    end = at + next(i for i, c in enumerate(runs.indices[at:]) if c != code)
                if batch.column("start")[at].as_py():
                    raise ValueError(f"{batch.column('file')[at]} was split between tasks: compress it with gzip")
                run = batch.column("line").slice(at, end - at)
                large = pa.types.is_large_binary(run.type)
                offsets = memoryview(run.buffers()[1]).cast("q" if large else "i")
                first, last = offsets[run.offset], offsets[run.offset + len(run)]
                yield batch.column("file")[at].as_py(), run.buffers()[2][first:last]
                at = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, parts in groupby(pieces(batches), key=lambda part: part[0]):
            rows, size = [], 0
            for record in records(_File(part for _, part in parts), name):
                rows.append(record)
                size += sum(len(x) for x in record if isinstance(x, bytes))
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), arrow.types)), schema=arrow)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), arrow.types)), schema=arrow)

    return lines.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of ARC files of either version, with HTTP headers and payload apart."""
    return _read(spark, path, _arc_records, ARC_COLUMNS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files; a revisit has the size and SHA-1 of the payload that it leaves out."""
    return _read(spark, path, _warc_records, WARC_COLUMNS)


def join_hot(rows: DataFrame, one_each: DataFrame, key: str) -> DataFrame:
    """``rows`` inner joined to a table with one row for each ``key``, which may hold most of the rows.

    A key with over a hundredth of all rows is one of fewer than 100, so these are
    sent to every task; the other keys are joined as usual.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_n"))
    hot = materialize(counts.where(F.col("_n") > rows.count() / 100).select(key), "hot_keys")
    few = F.broadcast(one_each.join(F.broadcast(hot), key, "left_semi"))
    return rows.join(few, key).unionByName(rows.join(F.broadcast(hot), key, "left_anti").join(one_each, key))


def find_revisits(records: DataFrame, order: Column, least_bytes: int) -> DataFrame:
    """``record_id, refers_to, refers_to_url, refers_to_date`` of the records whose payload another one keeps.

    Among equal payloads of at least ``least_bytes`` the record with the greatest
    ``order`` (then the greatest identifier) keeps it.
    """
    known = materialize(
        records.where(F.col("payload_bytes") >= least_bytes)
        .select("record_id", "payload_sha256", F.struct(order.alias("order"), "record_id", "url", "captured_at").alias("is")),
        "payloads",
    )
    keeper = known.groupBy("payload_sha256").agg(F.max("is").alias("keeper"), F.count("*").alias("copies"))
    repeated = materialize(keeper.where("copies > 1").drop("copies"), "repeated_payloads")
    copies = join_hot(known.select("record_id", "payload_sha256"), repeated, "payload_sha256")
    return copies.where("record_id != keeper.record_id").select(
        "record_id",
        F.col("keeper.record_id").alias("refers_to"),
        F.col("keeper.url").alias("refers_to_url"),
        F.col("keeper.captured_at").alias("refers_to_date"),
    )


def _warc_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(content: bytes) -> str:
        return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"

    def written(row: dict) -> bytes:
        headers, payload, keeper = row["http_headers"], row["payload"], row["refers_to"]
        block = (headers or b"") + (b"" if keeper else payload)
        kind = "revisit" if keeper else "resource" if headers is None else "response"
        content = row["content_type"] if headers is None else "application/http; msgtype=response"
        fields = {
            "WARC-Type": kind, "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["captured_at"],
            "WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"] if re.search(r"[1-9a-f]", row["ip"]) else None,
            "WARC-Payload-Digest": digest(payload), "WARC-Block-Digest": digest(block),
        }
        if keeper:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{keeper}>",
                "WARC-Refers-To-Target-URI": row["refers_to_url"], "WARC-Refers-To-Date": row["refers_to_date"],
                "Payload-Length": len(payload),
            }
        if row["truncated"]:
            fields["WARC-Truncated"] = "unspecified"
        fields |= {"Content-Type": content, "Content-Length": len(block)}
        lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
        return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block

    for batch in batches:
        for start in range(0, batch.num_rows, 256):  # a few at a time: records may be long
            some = batch.slice(start, 256).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(map(written, some), pa.binary())], ["record"])


def write_warc(records: DataFrame, path: str) -> None:
    """Write records, as ``read_arc`` gives them with ``refers_to`` columns, as gzipped WARC files."""
    record = records.mapInArrow(_warc_bytes, "record binary").select(F.col("record").cast("string"))
    record.write.options(**{"lineSep": "\r\n\r\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}).text(path)


def convert_archives(
    spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, least_bytes: int = 1000
) -> None:
    """Write the records of the ARC files at ``arc_path`` as WARC files to the new folder ``warc_path``.

    ``order`` chooses which of several equal payloads is kept, as in
    ``find_revisits``; by default it is the latest one.
    """
    records = read_arc(spark, arc_path)
    revisits = find_revisits(records, F.col("captured_at") if order is None else order, least_bytes)
    write_warc(records.join(materialize(revisits, "revisits"), "record_id", "left"), warc_path)


def resolve_revisits(records: DataFrame, name: Column) -> DataFrame:
    """``name, record_type, payload_bytes, payload_sha1, refers_to`` of records that ``read_warc`` gives.

    ``name`` is what the records are known by; ``refers_to`` is that of the record
    that keeps a revisit's payload, null if it is in none of the files.
    """
    known = materialize(
        records.select(
            name.alias("name"), "record_id", "record_type", "payload_bytes", "payload_sha1", F.col("refers_to").alias("kept_in")
        ),
        "records",
    )
    revisits = known.where("kept_in is not null").select("record_id", "kept_in")
    kept = join_hot(revisits, known.select(F.col("record_id").alias("kept_in"), F.col("name").alias("refers_to")), "kept_in")
    return known.join(kept.select("record_id", "refers_to"), "record_id", "left").drop("record_id", "kept_in")
