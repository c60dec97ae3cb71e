"""Make WARC archives seekable and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
Normalisation decompresses it once, writes each record as a separate gzip member, and lists the members in
a sidecar index. Any record can then be fetched with a single range read, and multiple tasks can read the
same archive in parallel.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from hashlib import sha1
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.tasks import (
    SLICE_BYTES,
    resolve_empty_folder,
    open_input,
    open_output,
    split_by_size,
)
from yearbook.sources import files

_INDEX_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, record_type STRING, record_id STRING, url STRING"
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "fault": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**20


def normalise_archives(
    spark: SparkSession, source: str, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the gzipped archives in ``source`` to a new ``folder`` as indexed archives with one member per record.

    Record bytes and order are preserved regardless of the original member boundaries. Archives are streamed, so
    only one compressed record is in memory at a time. Returns the manifest, with one row per archive: source,
    archive, records and fault. For a truncated or corrupt archive, the records before the error are kept and
    ``fault`` holds the error message; otherwise it is null.
    """
    folder = resolve_empty_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _normalise_archive(path, folder, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _MANIFEST_SCHEMA)

    # Only the paths are read here. Spark assigns them to tasks based on file size.
    paths_df = spark.read.format("binaryFile").load(str(source)).select("path")
    manifest_df = paths_df.mapInArrow(
        normalise_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest_df.write.json(f"{folder}/manifest")
    return spark.read.schema(manifest_df.schema).json(f"{folder}/manifest")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index, one row per record: archive, offset, length, record_type, record_id and url."""
    folder = files.qualify_path(spark, str(folder))
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter="*.idx", recursiveFileLookup=True)
        .json(folder)
    )
    return index_df.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the records referenced by rows from `read_index`. Filter the index first to decompress only a subset.

    Returns record_id, record_type, url, page_id, refers_to, payload, stated_bytes and stated_digest. The last
    two are the length and SHA-1 of the full payload as declared in the headers. Revisit records have an empty
    payload, and missing fields are null.
    """
    return index_df.select("archive", "offset", "length").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _normalise_archive(source: str, folder: str, compression_level: int) -> dict:
    stem = source.rpartition("/")[2].partition(".")[0]
    filename = f"{stem}-{sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    n_records, offset, error_message = 0, 0, None
    with (
        open_input(source) as source_file,
        open_output(f"{folder}/{filename}.idx") as index_file,
        open_output(f"{folder}/{filename}") as archive_file,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=source_file), compression_level
            ):
                entry = {
                    "archive": filename,
                    "offset": offset,
                    "length": len(member),
                } | _extract_id_fields(fields)
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return {
        "source": source,
        "archive": filename,
        "records": n_records,
        "fault": error_message,
    }


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Records end by Content-Length, never by a delimiter."""
    while header := _read_header(stream):
        fields = _fields(header)
        remaining = _parse_int64(fields.get("content-length"))
        if remaining is None or remaining < 0:
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
        parts = [compressor.compress(header)]
        while remaining:
            if not (chunk := stream.read(min(remaining, _READ_BYTES))):
                raise EOFError("the archive ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    lines = []
    while line := stream.readline(_READ_BYTES):
        if lines or line.startswith(b"WARC/"):
            lines.append(line)
            if line.isspace():
                return b"".join(lines)
        elif not line.isspace():
            raise ValueError("a record doesn't start with a WARC version")
    if lines:
        raise EOFError("the archive ends inside a record")
    return b""


def _fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, _, value in pairs}


def _extract_id_fields(fields: dict[str, str]) -> dict[str, str | None]:
    header_names = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in header_names.items()}


def _parse_int64(text: str | None) -> int | None:
    is_integer = text and len(text) <= 20 and text.removeprefix("-").isdecimal()
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in split_by_size(batch["length"].to_numpy(), SLICE_BYTES):
            for archive_path, entries in groupby(
                batch[batch_slice].to_pylist(), itemgetter("archive")
            ):
                with open_input(archive_path) as archive_file:
                    rows = [
                        _parse_record(
                            archive_file.read_at(entry["length"], entry["offset"])
                        )
                        for entry in entries
                    ]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_record(member: bytes) -> dict:
    record = io.BytesIO(zlib.decompress(member, _GZIP_FORMAT))
    fields = content_fields = _fields(_read_header(record))
    payload = record.read(int(fields["content-length"]))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
        content_fields = _fields(http_header)
    digest = fields.get("warc-payload-digest")
    return _extract_id_fields(fields) | {
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "stated_bytes": _parse_int64(content_fields.get("content-length")),
        "stated_digest": digest and digest.removeprefix("sha1:"),
        "payload": payload,
    }
