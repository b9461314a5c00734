"""Read plain or gzipped WARC files into the records consumed by `revisits`."""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Maps output columns to their source WARC header fields.
_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_COLUMNS = {
    **dict.fromkeys(_FIELDS, "string"),
    "http_head": "string",
    "payload": "binary",
}
_BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at `path`, which may be a glob, into one row per record.

    A task loads each raw file whole, so files must stay below Spark's 2 GB limit; they are
    decompressed a few megabytes at a time. Missing fields and unparseable dates become null.
    Incomplete records are flagged as `truncated`, and any other corruption fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
    records = files.mapInArrow(_parse_warc_batches, schema)
    return records.withColumn("warc_date", col("warc_date").try_cast("timestamp"))


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_COLUMNS)
    rows = []
    buffered_bytes = 0
    for content in (content for batch in batches for content in batch["content"]):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        for record in _iter_records(
            gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
        ):
            rows.append(record)
            buffered_bytes += sum(len(value or "") for value in record.values())
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {version[:40]!r}"
            )
        header = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            header[name.lower()] = value.strip()
        record = {column: header.get(field) for column, field in _FIELDS.items()}

        block = stream.read(content_length := int(header["content-length"]))
        if len(block) < content_length:
            record["truncated"] = "disconnect"
        if block.startswith(b"HTTP/"):
            http_head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
            record["http_head"], block = http_head.decode("latin-1"), b"".join(body)
        yield {**record, "payload": block}
