"""Write web archives (WARC 1.1), make them splittable, and read them in parallel.

An archive compressed as a single gzip stream can only be read sequentially. ``normalise_archives`` decompresses such
a file once, rewrites each record as a separate gzip member, and writes a sidecar index of their offsets.
``read_records`` uses the indexes to assign byte ranges to tasks.

Tasks access files through PyArrow, so folders can be on any file system that both PyArrow and Spark support. Files
are written under a hidden temporary name and renamed when complete, and a retried task writes the same files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.arrays import split_by_size
from scorewright.llm.tables import save
from scorewright.llm.warc_records import build_page_record, parse_record, split_records
from scorewright.operators.joins import lookup
from scorewright.storage import list_folder, qualified_uri

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, target_uri string"

_MANIFEST_SCHEMA = "uri string, records long"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
    }
)
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to single-stream gzip archives in an empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a response record,
    and the others are revisit records that reference it and have no payload. Files roll over once they reach
    ``file_bytes`` uncompressed. Returns the folder's manifest: each file's ``uri`` and number of ``records``.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null id sorts first and
    has no ``Page-ID`` header. Ties on id are broken by URL, and duplicate rows produce duplicate records. Payloads
    are never truncated, extra columns are ignored, and empty input produces no archives.
    """
    root = _require_empty_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in split_by_size(pc.binary_length(batch["payload"]), _BUFFER_BYTES)
        )
        records = (
            build_page_record(**row, date=date)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            uri = f"{root}/pages-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            n_records = 0
            n_bytes = 0
            with _open_atomic_writer(uri) as sink, gzip.GzipFile(
                "", "wb", compression_level, sink, mtime=0
            ) as stream:
                for record in chain([first_record], records):
                    n_bytes += stream.write(record)
                    n_records += 1
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch({"uri": [uri], "records": [n_records]})

    # Sort so that a retried task writes identical files.
    sorted_pages = _with_originals(pages, min_revisit_bytes).sortWithinPartitions(
        "page"
    )
    return save(
        sorted_pages.mapInArrow(write_partition, _MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and, for revisits, the ``original`` page that it duplicates."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Compare payloads by SHA-256 because SHA-1 has known collisions.
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    page = F.struct("page_id", "url", "content")
    candidates = hashed.filter(F.length("payload") >= min_bytes)
    originals = candidates.groupBy("content").agg(
        F.max(page).alias("original"), F.count("*").alias("pages")
    )
    joined = lookup(
        hashed, originals.filter("pages > 1").hint("merge"), "content", "left"
    )
    original = F.when(page < F.col("original"), F.col("original"))
    return joined.select(page.alias("page"), "payload", original.alias("original"))


def find_archives(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the ``uri`` of every ``*.warc.gz`` file in the given folders or glob patterns."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(paths)
    )
    return files.select(F.col("_metadata.file_path").alias("uri"))


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Copy the archive at each ``uri`` into an empty folder, with one gzip member per record and a sidecar index.

    Record bytes and order are preserved, regardless of the source's gzip member boundaries. Each file is streamed by
    one task in bounded memory, even for very large records. The index ``<archive>.index.jsonl`` has one line per
    record, matching ``INDEX_SCHEMA``. Returns the folder's manifest: each new ``uri``, its number of ``records``
    and its ``source``.

    Null and duplicate URIs are skipped, extra columns are ignored, and an empty archive produces an empty copy.
    A corrupt or truncated archive fails the job with an error that names the file.
    """
    root = _require_empty_folder(archives.sparkSession, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["uri"].to_pylist() for batch in batches
        ):
            # Add a hash prefix: names can collide across folders, and Spark ignores files starting with "_" or ".".
            name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{unquote(source.rpartition('/')[2])}"
            try:
                n_records = _rewrite_archive(source, root, name, compression_level)
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(
                    f"{source} is not a sound gzip archive: {error}"
                ) from error
            yield pa.record_batch(
                {
                    "uri": [f"{root}/{quote(name)}"],
                    "records": [n_records],
                    "source": [source],
                }
            )

    sources = archives.select("uri").dropna().distinct()
    repartitioned = sources.repartition(max(1, sources.count()))
    return save(
        repartitioned.mapInArrow(
            normalise_partition, f"{_MANIFEST_SCHEMA}, source string"
        ),
        f"{folder}/manifest",
    )


def _rewrite_archive(source: str, root: str, name: str, compression_level: int) -> int:
    target, n_records = f"{root}/{quote(name)}", 0
    # Commit the archive before its index so that an index never references a missing file.
    with _open(source) as raw, _open_atomic_writer(
        target + INDEX_SUFFIX
    ) as index, _open_atomic_writer(target) as sink:
        for headers, chunks in split_records(
            io.BufferedReader(gzip.GzipFile(fileobj=raw), _BUFFER_BYTES)
        ):
            offset, compressor = sink.tell(), zlib.compressobj(
                compression_level, wbits=_GZIP_WBITS
            )
            for chunk in chunks:
                sink.write(compressor.compress(chunk))
            sink.write(compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": sink.tell() - offset,
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "target_uri": headers.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            n_records += 1
    return n_records


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of a normalised folder into one DataFrame with ``INDEX_SCHEMA``."""
    return spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(
    index: DataFrame, folder: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read the records referenced by a folder's index, in byte ranges of about ``range_bytes``.

    Each record has its ``archive`` and ``offset``, its ``headers`` keyed by lower-case name, its ``payload`` (for
    HTTP, the message body) and the payload's base32 ``payload_sha1``. Filter the index first to read a subset.
    """
    root = qualified_uri(index.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, members in zip(batch["archive"].to_pylist(), batch["members"]):
                yield from _read_range(root, archive, members.as_py())

    ranges = index.groupBy(
        "archive", F.floor(F.col("offset") / range_bytes).alias("range")
    )
    ranges = save(
        ranges.agg(
            F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("members")
        )
    )
    # Set the partition count explicitly: range rows look small to Spark, but each one triggers a large read.
    n_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism, ranges.count() // 32
    )
    schema = "archive string, offset long, headers map<string, string>, payload binary, payload_sha1 string"
    return ranges.repartition(n_partitions).mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the records without their payloads, each with its resolved ``payload_bytes`` and ``payload_sha1``.

    Revisits take these values from the ``original`` record they reference, or null if it is not in ``records``.
    """
    metadata = save(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    headers = F.col("headers")
    is_revisit = headers["warc-type"].eqNullSafe("revisit")
    non_revisits = metadata.filter(~is_revisit)
    originals = non_revisits.groupBy(headers["warc-record-id"].alias("id")).agg(
        F.first(F.struct("*")).alias("original")
    )
    revisits = lookup(
        metadata.filter(is_revisit).withColumn("id", headers["warc-refers-to"]),
        originals,
        "id",
        "left",
    )
    resolved = revisits.withColumns(
        {name: F.col("original")[name] for name in ("payload_bytes", "payload_sha1")}
    )
    return non_revisits.unionByName(resolved.drop("id"), allowMissingColumns=True)


def _read_range(
    root: str, archive: str, members: list[dict[str, int]]
) -> Iterator[pa.RecordBatch]:
    start_offset = members[0]["offset"]
    with _open(f"{root}/{quote(archive)}") as source:
        data = memoryview(
            source.read_at(
                members[-1]["offset"] + members[-1]["length"] - start_offset,
                start_offset,
            )
        )
    rows, n_bytes = [], 0
    for member in members:
        record = zlib.decompress(
            data[member["offset"] - start_offset :][: member["length"]], _GZIP_WBITS
        )
        rows.append(
            {"archive": archive, "offset": member["offset"], **parse_record(record)}
        )
        n_bytes += len(record)
        if n_bytes >= _BUFFER_BYTES or member is members[-1]:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, n_bytes = [], 0


def _require_empty_folder(spark: SparkSession, folder: str) -> str:
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualified_uri(spark, folder)


def _resolve_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_writer(uri: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_file_system(uri)
    parent, _, name = path.rpartition("/")
    fs.create_dir(parent)
    temp_path = f"{parent}/_attempt-{TaskContext.get().taskAttemptId()}-{name}"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as sink:
            yield sink
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
