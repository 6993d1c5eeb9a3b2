"""Reading WARC files (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    substring,
    substring_index,
    when,
)

from podiumprep.llm.warc.headers import parse_headers

HEADER_TERMINATOR = "\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_BYTES_PER_BATCH = 8 << 20


def read_warc(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read plain or gzipped WARC files into a DataFrame with the ``parse_records`` schema.

    Each file is decompressed record by record within one task. By default Spark loads the raw file
    into memory, which works on any file system but is limited to 2 GB per file. With ``streamed``,
    the task opens the file directly and buffers only a few records, regardless of file size. This
    requires a file system that Arrow can access from the executors.

    A truncated, corrupt or non-WARC file fails the read with an error that names the file.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for uri, content in zip(*batch.columns):
                for record in _read_file_records(uri.as_py(), content.as_buffer()):
                    buffer.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.record_batch({"record": buffer})
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch({"record": buffer})

    content = lit(None).cast("binary") if streamed else col("content")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", content)
    )
    return parse_records(files.mapInArrow(extract_records, "record binary"))


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse a binary ``record`` column containing one complete WARC record per row.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date`` and ``profile``, plus the
    ``status``, ``headers`` and ``payload`` of the embedded HTTP response. For other records, the
    entire content block is the payload. Missing or malformed fields are null.
    """
    record, warc_header, block, http_header = map(
        col, ("record", "head", "block", "http_head")
    )

    def get_field(name: str) -> Column:
        matches = regexp_extract_all(
            warc_header, lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\s])")
        )
        return get(matches, 0)

    def extract_body(message: Column, header_block: Column, length: Column) -> Column:
        return substring(
            message, octet_length(header_block) + len(HEADER_TERMINATOR) + 1, length
        )

    is_http = substring(block, 1, 5) == lit(b"HTTP/")
    return (
        raw_records.select(record, _extract_header_block(record).alias("head"))
        .withColumn(
            "block",
            extract_body(
                record, warc_header, get_field("Content-Length").try_cast("int")
            ),
        )
        .withColumn("http_head", when(is_http, _extract_header_block(block)))
        .select(
            get_field("WARC-Record-ID").alias("record_id"),
            lower(get_field("WARC-Type")).alias("warc_type"),
            get_field("WARC-Target-URI").alias("target_uri"),
            get_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
            get_field("WARC-Profile").alias("profile"),
            regexp_extract(http_header, r"^\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            parse_headers(http_header).alias("headers"),
            coalesce(
                extract_body(block, http_header, octet_length(block)), block
            ).alias("payload"),
        )
    )


def _extract_header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), HEADER_TERMINATOR, 1)


def _read_file_records(uri: str, content: pa.Buffer | None) -> Iterator[bytes]:
    """Yield a file's records from ``content``, or stream them from ``uri`` if it is None."""
    with io.BufferedReader(
        _open_stream(uri) if content is None else pa.BufferReader(content)
    ) as stream:
        is_gzipped = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        try:
            yield from _split_records(
                uri, gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} cannot be unpacked: {error}") from error


def _open_stream(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return filesystem.open_input_stream(path, compression=None)


def _split_records(uri: str, stream: io.BufferedIOBase) -> Iterator[bytes]:
    lines: list[bytes] = []
    for line in iter(stream.readline, b""):
        if line.strip():
            lines.append(line.rstrip(b"\r\n"))
        elif lines:
            header, lines = b"\r\n".join(lines), []
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(
                    f"{uri} holds something that is no WARC record: {header[:80]!r}"
                )
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise ValueError(f"{uri} ends inside a record")
            yield header + HEADER_TERMINATOR.encode() + block
    if lines:
        raise ValueError(f"{uri} ends inside a record")
