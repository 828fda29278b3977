"""Write and read web archives (WARC 1.1) that are compressed with a Zstandard dictionary.

The files follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame holding the
dictionary, followed by one frame per record. This allows random access to any record, while the
dictionary still compresses the markup and headers shared across records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    sha1,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from kinelake.llm.frames import (
    Columns,
    map_groups,
    hash_partition_id,
    required_partitions,
    staged,
    make_arrow_converter,
    clean_text,
)
from kinelake.operators.ordering import explode_range
from kinelake.operators.skew import LookupTable
from kinelake.storage import files

# Magic number and header layout of the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_ARCHIVE_SUFFIX = ".warc.zst"
_BLANK_LINE = b"\r\n\r\n"
# Bytes taken from each end of a sampled payload for dictionary training.
_SAMPLED_BYTES = 4096
# Approximate size of a record's headers.
_HEADER_BYTES = 400
_READ_BYTES = 1 << 14
_RECORDS_PER_BATCH = 256

_RECORD_ORDER = ("page_id", "capture", "copy")
_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORDS_SCHEMA = (
    "file string, offset long, record_id string, record_type string, page_id long, url string, "
    "captured_at string, payload_digest string, refers_to_record string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 8 << 20,
    dictionary_bytes: int = 110 << 10,
    dictionary_samples: int = 2_000,
    level: int = 3,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder and return one manifest row per file.

    Every row becomes a record, including duplicates. Among rows with identical payloads of at least
    ``min_revisit_bytes``, one with the largest id is written as a response and the rest as revisit
    records. A null html becomes an empty payload, and a null or empty url becomes ``urn:page:<id>``.
    Empty input produces no files. Each file holds about ``archive_bytes`` before compression.

    Executors write through PyArrow, so ``folder`` must be a shared location that it can open. Files
    are committed by rename and are byte-identical across attempts, so task retries are idempotent.

    Payloads are never truncated or split. Other columns are ignored, regardless of their names.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.ensure_dir(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records, n_bytes = _plan_records(pages, min_revisit_bytes)
    dictionary = _train_dictionary(records, date, dictionary_bytes, dictionary_samples)
    n_archives = required_partitions(n_bytes, archive_bytes)
    with_archive_id = records.withColumn(
        "archive", hash_partition_id(n_archives, "capture", "copy")
    )
    partitioned = with_archive_id.repartitionById(n_archives, col("archive"))
    write = partial(
        _write_archive, files.qualify_path(spark, folder), date, dictionary, level
    )
    manifest = map_groups(partitioned, ["archive"], write, _MANIFEST_SCHEMA)
    return staged(manifest, "manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's archives as one row per record, with file, offset, main headers and ``payload``.

    A corrupt or truncated frame raises an error.
    """
    to_arrow_table = make_arrow_converter(spark, _RECORDS_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                records = _parse_archive(path.as_py(), memoryview(content.as_buffer()))
                for chunk in batched(records, _RECORDS_PER_BATCH):
                    columns = {
                        name: [record[name] for record in chunk] for name in chunk[0]
                    }
                    yield from to_arrow_table(columns).to_batches()

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_ARCHIVE_SUFFIX}")
        .load(folder)
    )
    return archives.select("path", "content").mapInArrow(parse_batches, _RECORDS_SCHEMA)


def index_records(records: DataFrame) -> DataFrame:
    """Drop the payloads and add ``payload_bytes`` and the revisited page id, ``refers_to``.

    For a revisit, both come from the referenced response and are null if it is not in ``records``.
    """
    with_sizes = records.withColumn("own_bytes", length("payload").cast("long")).drop(
        "payload"
    )
    index = staged(with_sizes, "records")
    referenced_ids = index.select("refers_to_record").distinct()
    responses = index.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        col("own_bytes").alias("payload_bytes"),
    ).join(referenced_ids, "refers_to_record", "left_semi")
    resolved = LookupTable(responses, ["refers_to_record"]).join(
        index, "left", spread_by="record_id"
    )
    is_revisit = col("record_type") == "revisit"
    size = when(is_revisit, col("payload_bytes")).otherwise(col("own_bytes"))
    return resolved.withColumn("payload_bytes", size).drop("own_bytes")


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int
) -> tuple[DataFrame, int | None]:
    """Return the records to write and their estimated total size. Revisits get empty payloads."""
    page_id = col("page_id").cast("long")
    url = nullif(clean_text("url"), lit(""))
    payloads = pages.filter(page_id.isNotNull()).select(
        page_id,
        coalesce(url, concat(lit("urn:page:"), page_id)).alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    )
    # WARC digests use SHA-1, but it has known collisions, so deduplicate on SHA-256 instead.
    keyed = payloads.withColumn("content", _fingerprint(col("payload"))).withColumn(
        "capture", _fingerprint(concat_ws(" ", "page_id", F.hex("content"), "url"))
    )
    captures = keyed.groupBy(
        "capture", "page_id", "content", length("payload").alias("size")
    )
    captures = staged(captures.count(), "captures")
    groups = captures.groupBy("content", "size").agg(
        F.max(F.struct("page_id", "capture"))["capture"].alias("response"),
        F.sum("count").alias("n_rows"),
    )
    size = col("size")
    n_rows = col("n_rows")
    response = col("response")
    duplicate_groups = groups.filter((n_rows > 1) & (size >= min_revisit_bytes))
    responses = LookupTable(duplicate_groups.select("content", "response"), ["content"])
    is_revisit = response.isNotNull() & (
        (response != col("capture")) | (col("copy") > 0)
    )
    records = responses.join(
        _number_duplicates(keyed, captures), "left", spread_by="capture"
    ).select(
        "capture",
        "copy",
        "page_id",
        "url",
        unhex(sha1("payload")).alias("digest"),
        when(is_revisit, response).alias("refers_to"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    n_stored = when(size >= min_revisit_bytes, 1).otherwise(n_rows)
    return (
        records,
        groups.agg(F.sum(size * n_stored + _HEADER_BYTES * n_rows)).first()[0],
    )


def _fingerprint(value: Column) -> Column:
    return unhex(sha2(value, 256))


def _number_duplicates(df: DataFrame, captures: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index. Only duplicate rows are shuffled, each once per task."""
    duplicate_keys = LookupTable(
        captures.filter(col("count") > 1).select("capture", "count"), ["capture"]
    )
    if not duplicate_keys.count:
        return df.withColumn("copy", lit(0))
    unique_rows = duplicate_keys.join(df, "left_anti", spread_by="url").withColumn(
        "copy", lit(0)
    )
    deduplicated = duplicate_keys.join(df, spread_by="url").distinct()
    copies = explode_range(deduplicated, lit(0), col("count") - 1, "copy")
    return unique_rows.unionByName(copies.select(*unique_rows.columns))


def _train_dictionary(
    records: DataFrame, date: str, size: int, n_samples: int
) -> bytes:
    """Train a dictionary on a pseudo-random sample of records, capped in count and length."""
    sampled_ids = (
        records.select("page_id").orderBy(xxhash64("page_id")).limit(n_samples)
    )
    sample_df = records.join(
        broadcast(sampled_ids), "page_id", "left_semi"
    ).withColumns(
        {"payload": _head_and_tail(col("payload")), "url": _head_and_tail(col("url"))}
    )
    rows = sample_df.orderBy(*_RECORD_ORDER).limit(n_samples).collect()
    samples = [_format_record(row.asDict(), date) for row in rows]
    try:
        return zstandard.train_dictionary(
            size, samples, k=1024, d=8, steps=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which the format allows.
        return b"".join(samples)[-size:]


def _head_and_tail(value: Column) -> Column:
    truncated = concat(
        *(substring(value, start, _SAMPLED_BYTES) for start in (1, -_SAMPLED_BYTES))
    )
    return when(length(value) > 2 * _SAMPLED_BYTES, truncated).otherwise(value)


def _record_id(capture: bytes, copy: int = 0) -> str:
    digest = hashlib.sha1(capture + struct.pack("<q", copy)).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"


def _format_record(record: dict, date: str) -> bytes:
    page_id = record["page_id"]
    refers_to = record["refers_to"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
        + record["payload"]
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(record["capture"], record["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"], string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(record['digest']).decode()}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _record_id(refers_to)
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    )
    return b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def _write_archive(
    folder: str, date: str, dictionary: bytes, level: int, group: pa.Table
) -> Columns:
    location = f"{folder}/archive-{group['archive'][0].as_py():08d}{_ARCHIVE_SUFFIX}"
    file_system, path = fs.FileSystem.from_uri(quote(location, ":/@"))
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    embedded_dict = zstandard.compress(dictionary)
    sorted_records = group.sort_by([(name, "ascending") for name in _RECORD_ORDER])
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 20) as stream:
        stream.write(
            _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(embedded_dict)) + embedded_dict
        )
        for batch in sorted_records.to_batches(_RECORDS_PER_BATCH):
            for record in batch.to_pylist():
                stream.write(compressor.compress(_format_record(record, date)))
        n_bytes = stream.tell()
    file_system.move(temp_path, path)
    return {"file": [location], "n_records": [len(group)], "n_bytes": [n_bytes]}


def _parse_archive(path: str, content: memoryview) -> Iterator[dict]:
    magic, size = _FRAME_HEADER.unpack_from(content)
    position, dictionary = 0, None
    if magic == DICTIONARY_MAGIC:
        position = _FRAME_HEADER.size + size
        embedded_dict = bytes(content[_FRAME_HEADER.size : position])
        if embedded_dict.startswith(zstandard.FRAME_HEADER):
            embedded_dict = zstandard.decompress(embedded_dict)
        dictionary = zstandard.ZstdCompressionDict(embedded_dict)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while position < len(content):
        offset = position
        frame = decompressor.decompressobj()
        record = io.BytesIO()
        while not frame.eof:
            if not (compressed := content[position : position + _READ_BYTES]):
                raise ValueError(f"{path} ends inside the record at {offset}.")
            record.write(frame.decompress(compressed))
            position += len(compressed) - len(frame.unused_data)
        yield {"file": path, "offset": offset, **_parse_record(record.getvalue())}


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    block = body[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "payload_digest": fields.get("warc-payload-digest"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
    }
