"""Read and write Zstandard-compressed WARC files. Each archive is processed by a single task."""

from __future__ import annotations

import io
import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.llm import warc_format
from modelyard.llm.corpus import sanitize_text
from modelyard.llm.runtime import BATCH_BYTES, split_batches_by_bytes
from modelyard.operators.joins import LookupTable
from modelyard.session import checkpoint
from modelyard.shipping import ship_package
from modelyard.sources.filesystem import escape_glob, exists, qualified_uri

ARCHIVE_BYTES = 16 * 1024 * 1024

# The compression dictionary is trained on the prefixes of about SAMPLE_PAGES pages. It only affects archive size.
DICTIONARY_BYTES = 64 * 1024
SAMPLE_PAGES = 500
SAMPLE_PAGE_BYTES = 16 * 1024

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_status": pa.int32(),
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def read_warc(
    spark: SparkSession,
    path: str,
    fail_fast: bool = True,
    max_record_bytes: int = 256 * 1024 * 1024,
    streamed: bool = True,
) -> DataFrame:
    """Read a ``.warc.zst`` file, or all such files under a directory, into one row per record.

    ``headers`` and ``http_headers`` are maps with lowercase keys. ``payload`` is the raw HTTP body, or the whole
    block for non-HTTP records. Frame checksums, the version, mandatory fields, lengths and digests are validated.
    A corrupt record fails the job or, if ``fail_fast`` is false, produces a row with only ``archive``, ``offset``
    and ``error`` set. An empty file or directory produces no rows.

    By default, archives of any size are streamed through PyArrow filesystems, as in ``write_warc``. Set
    ``streamed=False`` for storage that only Spark can access; each archive must then fit in a task's memory.
    """
    ship_package(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup="true"
    )
    files_df = reader.load(escape_glob(path))
    archives_df = files_df.select(
        "path", F.lit(b"").alias("content") if streamed else "content"
    )

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for file in (
            row
            for batch in split_batches_by_bytes(batches, "content")
            for row in batch.to_pylist()
        ):
            with (
                _open(file["path"]) if streamed else io.BytesIO(file["content"])
            ) as stream:
                for record in warc_format.read_records(stream, max_record_bytes):
                    if fail_fast and "error" in record:
                        raise warc_format.WarcError(
                            f"{file['path']} at byte {record['offset']}: {record['error']}"
                        )
                    yield {"archive": file["path"], **record}

    return archives_df.mapInArrow(
        lambda batches: _to_record_batches(iter_records(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def write_warc(
    pages_df: DataFrame,
    path: str,
    revisit_from_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write each (``page_id``, ``url``, ``html``) row as a WARC record in a new directory and return the manifest.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the lowest ID becomes the only
    response record, and the others become revisit records. Page IDs are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` headers. A null ``html`` is written as empty, a null ``url`` as 'about:blank', and null
    IDs sort last. Every row, including exact duplicates, gets a unique record ID.

    Tasks write through PyArrow filesystems. Each archive is written to a temporary file and renamed once complete.
    Retries are idempotent: a retried task writes the same archives under the same names.
    """
    spark = pages_df.sparkSession
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists already; archives are written into a new folder."
        )
    ship_package(spark)
    df = pages_df.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        _payload().alias("payload"),
    )
    # Checkpoint a row ID so duplicate rows are identified consistently in both passes below and across retries.
    indexed_df = df.withColumn("row", F.monotonically_increasing_id())
    df = checkpoint(indexed_df.withColumn("digest", F.unhex(F.sha2("payload", 256))))
    dictionary = _train_zstd_dictionary(df)
    output_uri = qualified_uri(spark, path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = (
            page
            for batch in split_batches_by_bytes(batches, "payload")
            for page in batch.to_pylist()
        )
        for entry in _write_archives(
            partition_pages, output_uri, dictionary, warc_date, archive_bytes
        ):
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    joined_df = _find_revisit_targets(df, revisit_from_bytes).attach(df, ["digest"])
    sorted_df = joined_df.sortWithinPartitions("page_id", "row").withColumn(
        "partition", F.spark_partition_id()
    )
    manifest_df = checkpoint(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest_df.write.json(f"{path}/_manifest")
    return manifest_df


def _payload() -> Column:
    return F.coalesce(F.col("html").cast("binary"), F.lit(b""))


def _find_revisit_targets(df: DataFrame, min_bytes: int) -> LookupTable:
    """Map the digest of each duplicated payload of at least ``min_bytes`` to the page with the lowest ID."""
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "url", "row")
    )
    grouped_df = df.groupBy("digest", F.length("payload").alias("bytes")).agg(
        first_page.alias("original"), F.count("*").alias("pages")
    )
    return LookupTable(
        grouped_df.where((F.col("pages") > 1) & (F.col("bytes") >= min_bytes)).select(
            "digest", "original"
        )
    )


def _train_zstd_dictionary(df: DataFrame) -> bytes:
    """Train a dictionary so per-record frames can share common content. Return empty bytes for too few pages."""
    prefixes_df = df.select(
        F.substring("payload", 1, SAMPLE_PAGE_BYTES).alias("sample"), "page_id", "url"
    )
    fraction = min(1.0, SAMPLE_PAGES / max(df.count(), 1))
    sampled_df = prefixes_df.where(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(2**40)) < fraction * 2**40
    )
    samples = [
        bytes(row.sample)
        for row in sampled_df.select("sample").limit(2 * SAMPLE_PAGES).collect()
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_archives(
    pages: Iterator[dict],
    output_uri: str,
    dictionary: bytes,
    warc_date: str,
    target_bytes: int,
) -> Iterator[dict]:
    file_system, root = _resolve_filesystem(output_uri)
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    for archive_index, first_page in enumerate(pages):
        file_name = f"part-{first_page['partition']:05}-{archive_index:05}.warc.zst"
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
        file_system.create_dir(root)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            record_count, size = 0, stream.write(
                warc_format.build_dictionary_frame(dictionary)
            )
            for page in itertools.chain([first_page], pages):
                record_count, size = record_count + 1, size + stream.write(
                    compressor.compress(_serialize_page(page, warc_date))
                )
                if size >= target_bytes:
                    break
        file_system.move(temp_path, f"{root}/{file_name}")
        yield {
            "archive": f"{output_uri}/{file_name}",
            "records": record_count,
            "bytes": size,
        }


def _serialize_page(page: dict, warc_date: str) -> bytes:
    def build_record_id(row: dict) -> str:
        name = f"{row['row']} {row['page_id']} {row['url']} {page['digest'].hex()} {warc_date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(row: dict) -> str:
        return quote(row["url"], safe="%:/?#[]@!$&'()*+,;=") or "about:blank"

    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["row"] != page["row"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.serialize_message(
        "HTTP/1.1 200 OK", http_fields, b"" if is_revisit else payload
    )
    return warc_format.serialize_record(fields, block)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(spark_path: str) -> io.BufferedReader:
    file_system, path = _resolve_filesystem(quote(spark_path, safe="/:@"))
    return io.BufferedReader(file_system.open_input_file(path), BATCH_BYTES)


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record.get("payload", b"")) + 1024
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
