"""Read and write web archives (WARC 1.1), including segmented records and chunked HTTP bodies.

I/O uses Spark's built-in reader and writer, so any file system Spark supports will work and task retries do not
produce duplicate output.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    conv,
    expr,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    row_number,
    sha1,
    sha2,
    sort_array,
    struct,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.frames import lookup_join, with_group_aggregates
from skyledger.llm.warc_format import (
    encode_chunked,
    extract_http_payload,
    parse_records,
    serialize_record,
)
from skyledger.session import resolve_hadoop_path

MAX_SEGMENT_BYTES = 1 << 23
_BATCH_BYTES = 1 << 22
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# Standard profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Maps each column name to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}
_PARSED_SCHEMA = pa.schema(
    {**dict.fromkeys([*_FIELDS, "file", "problem"], pa.string()), "block": pa.binary()}
)
_HEADER_COLUMNS = [
    "record_type",
    "page_id",
    "url",
    "captured_at",
    "refers_to_record",
    "stated_digest",
    "content_type",
    "file",
]


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers. Ten hex digits map to eight in Base32."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_groups = transform(
        hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")
    )
    return translate(
        array_join(base32_groups, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 4096,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` becomes the response and the
    rest become revisits of it. A response is an HTTP message in chunks of ``chunk_bytes``; anything beyond
    ``segment_bytes`` goes into continuation records. Each record is a separate gzip member, and the page ID is stored
    in ``WARC-Page-ID``.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace and control characters in
    URLs are percent-encoded. Null IDs rank last. Among tied or duplicate rows, one becomes the response and the rest
    become revisits. Other columns are ignored, and empty input produces no records.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES or chunk_bytes < 1:
        raise ValueError(
            f"Segments hold from 1 to {MAX_SEGMENT_BYTES} bytes, and chunks at least 1."
        )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # SHA-1 has known collisions, so deduplicate on SHA-256 and use SHA-1 only in the header.
    df = with_group_aggregates(
        df.withColumn("key", sha2("payload", 256)),
        ["key"],
        "page_id",
        newest=(F.max, "page_id"),
    )
    df = df.withColumn(
        "copy",
        row_number().over(Window.partitionBy("key", "salt", "page_id").orderBy("url")),
    )
    is_response = expr("page_id <=> newest AND copy = 1") | (
        octet_length("payload") < min_revisit_bytes
    )
    df = df.withColumns(
        {"is_response": is_response, "digest": payload_digest("payload")}
    )

    def serialize_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_chunks = (
            batch.slice(start, 64).to_pylist()
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        pages = (page for chunk in row_chunks for page in chunk)
        records = (
            record
            for page in pages
            for record in _build_page_records(
                page, warc_date, segment_bytes, chunk_bytes
            )
        )
        yield from _to_record_batches(
            ({"block": _gzip_without_last_byte(record)} for record in records),
            pa.schema({"block": pa.binary()}),
        )

    gzip_members = df.mapInArrow(serialize_and_compress, "block BINARY").select(
        col("block").cast("string")
    )
    gzip_members.write.text(directory, compression="none", lineSep="\0")
    _rename_archive_files(pages.sparkSession, directory)


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the gzipped or uncompressed archives in ``directory``, returning one row per logical record.

    Segments are grouped by origin ID across files, sorted, and validated against the total length. Unsegmented
    records are not shuffled. ``payload`` is the HTTP body without chunk framing, or the raw block for non-HTTP
    records; it is null for revisits (see ``resolve_revisits``).

    Corrupt input never fails the job. Records with missing or conflicting segments, an incorrect length or invalid
    framing get a ``problem`` and a null payload, and a truncated file adds an error row. Duplicate segments are
    dropped. Each file is loaded into memory as stored, so files must be under 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
        .select("path", "content")
    )

    def read_records(segmented: bool) -> DataFrame:
        schema = from_arrow_schema(_PARSED_SCHEMA)
        return files.mapInArrow(
            lambda batches: _to_record_batches(
                _parse_archives(batches, segmented), _PARSED_SCHEMA
            ),
            schema,
        )

    unsegmented_df = read_records(segmented=False).select(
        "record_id", *_HEADER_COLUMNS, "problem", "block"
    )
    reassembled_df = _reassemble_segments(read_records(segmented=True)).select(
        unsegmented_df.columns
    )
    casts = {
        "page_id": col("page_id").try_cast("long"),
        "captured_at": col("captured_at").try_cast("timestamp"),
    }
    combined_df = unsegmented_df.union(
        reassembled_df.mapInArrow(_decode_batches, unsegmented_df.schema)
    )
    return combined_df.withColumns(casts).withColumnRenamed("block", "payload")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's ``columns`` from the referenced response, and add its page ID as ``refers_to``.

    These values are null if the response is missing from ``records``. The input is scanned multiple times.
    """
    original = struct("page_id", *columns)
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_record")
    )
    originals = responses.agg(F.max(original).alias("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    resolved_cols = {
        "refers_to": col("original.page_id"),
        **{name: col("original")[name] for name in columns},
    }
    revisits = lookup_join(
        records.where(is_revisit), originals, ["refers_to_record"], "record_id"
    ).withColumns(resolved_cols)
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.union(revisits.select(non_revisits.columns))


def _build_page_records(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    def make_record_id(
        page_id: int | None, copy_number: int = 1, segment_number: int = 1
    ) -> str:
        name = f"{warc_date}/{page['key']}/{page_id}/{copy_number}/{segment_number}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    url = (
        "about:blank"
        if page["url"] is None
        else _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])
    )
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": url}
    record_fields = {
        "WARC-Type": "response" if page["is_response"] else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"], page["copy"]),
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not page["is_response"]:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["newest"]),
        }
        yield serialize_record(record_fields | revisit_fields, _HTTP_HEADER)
        return
    block = _HTTP_HEADER + encode_chunked(page["payload"], chunk_bytes)
    segments = [
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    ]
    yield serialize_record(
        record_fields | {"WARC-Segment-Number": 1 if len(segments) > 1 else None},
        segments[0],
    )
    for number, segment in enumerate(segments[1:], start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page["page_id"], page["copy"], number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(segments) else None
            ),
        }
        yield serialize_record(continuation_fields, segment)


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB. If that
    byte is nonzero, an empty member is appended first.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rename_archive_files(spark: SparkSession, directory: str) -> None:
    """Change the output file extension from ``.txt`` to ``.warc.gz``. The files are readable with either."""
    file_system, path = resolve_hadoop_path(spark, directory)
    for status in file_system.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            file_system.rename(
                status.getPath(), path.suffix(f"/{name.removesuffix('.txt')}.warc.gz")
            )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of a few megabytes each, based on block size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("block") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _parse_archives(files: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[dict]:
    """Yield raw segments if ``segmented`` is true, otherwise decoded unsegmented records."""
    for path, content in (
        file for batch in files for file in zip(batch["path"], batch["content"])
    ):
        path, content = path.as_py(), content.as_py()
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        try:
            for fields, block in parse_records(stream):
                if segmented == (
                    _FIELDS["number"] in fields or _FIELDS["origin"] in fields
                ):
                    row = {column: fields.get(name) for column, name in _FIELDS.items()}
                    row.update(file=path, block=block)
                    yield row if segmented else _decode_row(row)
        except (ValueError, EOFError, OSError, zlib.error) as error:
            if not segmented:
                yield {
                    "file": path,
                    "problem": f"the rest of the file is unreadable: {error}",
                }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per origin ID, with the first segment's header fields and all blocks concatenated."""
    segment_number, total_length = (
        col(name).try_cast("long") for name in ("number", "total")
    )
    grouped_df = segments.groupBy(
        coalesce("origin", "record_id", "file").alias("record_id")
    ).agg(
        F.min(struct(segment_number.alias("number"), *_HEADER_COLUMNS)).alias("head"),
        F.max(total_length).alias("total"),
        sort_array(collect_list(struct(segment_number.alias("number"), "block"))).alias(
            "found"
        ),
    )
    deduplicated_df = grouped_df.withColumn(
        "parts", expr("filter(found, (part, i) -> NOT part <=> get(found, i - 1))")
    )
    # Concatenating as strings copies each byte once, without decoding or validating it.
    concatenated_df = deduplicated_df.withColumn(
        "whole", array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    )
    problem_sql = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'segments conflict'
        WHEN total IS NULL OR NOT parts.number <=> sequence(1L, size(parts)) THEN 'segments are missing'
        WHEN total <> octet_length(whole) THEN 'segments do not add up to the total length' END"""
    validated_df = concatenated_df.withColumn("problem", expr(problem_sql))
    return validated_df.selectExpr(
        "record_id", "head.*", "problem", "if(problem IS NULL, whole, NULL) AS block"
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (
            row
            for start in range(0, len(batch), 64)
            for row in batch.slice(start, 64).to_pylist()
        )
        yield from _to_record_batches(map(_decode_row, rows), batch.schema)


def _decode_row(row: dict) -> dict:
    """Return the row with its block replaced by the decoded payload."""
    if row["block"] is None or row["record_type"] == "revisit":
        return row | {"block": None}
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return row
    try:
        return row | {"block": extract_http_payload(row["block"])}
    except ValueError as error:
        return row | {"block": None, "problem": str(error)}
