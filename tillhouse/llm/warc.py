"""Read and write web pages as dictionary-compressed WARC archives.

Each task writes its own hidden temporary files. Files from successful attempts are committed by
rename only after all tasks finish, so failed or retried tasks add no duplicate records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import configure_workers
from tillhouse.llm.warc_format import read_archive, serialize_record, write_archive
from tillhouse.operators.lookup import join_lookup
from tillhouse.scratch import materialize
from tillhouse.store import resolve_hadoop_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_URL = "about:blank"
READ_BATCH_BYTES = 4 << 20
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """The minimum payload size for deduplication, and the size limits that bound task memory."""

    min_revisit_bytes: int = 1000
    file_bytes: int = 64 << 20
    training_bytes: int = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id, then
    url, becomes a response record, and the others become revisit records that refer to it. Nulls
    sort lowest. Duplicate rows produce identical records. A null html is an empty payload, a null
    url is written as ``about:blank``, and spaces, control and non-ASCII characters in a url are
    percent-encoded. Other columns are ignored, and empty input writes no files.

    Returns the ``file`` name, ``n_records`` and ``n_bytes`` of each archive.
    """
    configure_workers(pages.sparkSession)
    output_uri = _create_output_folder(pages.sparkSession, output_dir)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in _write_temp_archives(records, output_uri, layout):
            yield pa.RecordBatch.from_pylist([archive])

    manifest_schema = "file string, hidden string, n_records long, n_bytes long"
    archives = materialize(
        _with_originals(pages, layout).mapInArrow(write_partition, manifest_schema)
    )
    archives.foreachPartition(lambda rows: _commit_archives(rows, output_uri))
    return archives.drop("hidden")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``.warc.zst`` files in a directory into a DataFrame with ``RECORD_SCHEMA``.

    Revisit records have a null ``payload``; ``refers_to_record`` identifies the record holding it.
    Each file is read by a single task, and a corrupt record fails the job.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _parse_archive(path.as_py(), content.as_buffer())

    configure_workers(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _create_output_folder(spark: SparkSession, output_dir: str) -> str:
    fs, path = resolve_hadoop_path(spark, output_dir)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(f"{output_dir} is not empty")
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString()


def _with_originals(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return each page with its ``payload`` and the ``original`` page it duplicates, if any."""
    payloads = pages.selectExpr(
        "named_struct('id', bigint(page_id), 'url', url) AS page",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    digest_groups = (
        payloads.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
    )
    originals = materialize(digest_groups.where("copies > 1").drop("copies"))
    joined = join_lookup(payloads, originals, ["digest"], "left")
    return joined.withColumn("original", F.nullif("original", "page"))


def _serialize_page_record(row: dict, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, row["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(fields, HTTP_HEAD % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, row["digest"]),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields | revisit_fields, HTTP_HEAD % len(payload))


def _record_id(page: dict, digest: str) -> str:
    name = repr((page["id"], page["url"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or UNKNOWN_URL, safe=punctuation)


def _write_temp_archives(
    records: Iterator[bytes], output_uri: str, layout: ArchiveLayout
) -> Iterator[dict]:
    fs, output_dir = FileSystem.from_uri(output_uri)
    task = TaskContext.get()
    # Each archive consumes records from the shared iterator until it reaches its size limit.
    for file_index, first_record in enumerate(records):
        name = f"part-{task.partitionId():05d}-{file_index:04d}.warc.zst"
        temp_name = f"_{name}.attempt-{task.taskAttemptId()}"
        with fs.open_output_stream(
            f"{output_dir}/{temp_name}", None, buffer_size=1 << 20
        ) as file:
            remaining = chain([first_record], records)
            count = write_archive(
                file, remaining, layout.file_bytes, layout.training_bytes
            )
            size = file.tell()
        yield {"file": name, "hidden": temp_name, "n_records": count, "n_bytes": size}


def _commit_archives(archives: Iterable[Row], output_uri: str) -> None:
    fs, output_dir = FileSystem.from_uri(output_uri)
    for archive in archives:
        if fs.get_file_info(f"{output_dir}/{archive.file}").type == FileType.NotFound:
            fs.move(f"{output_dir}/{archive.hidden}", f"{output_dir}/{archive.file}")


def _parse_archive(path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for fields, block in read_archive(content):
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        page_id = fields.get("warc-page-id")
        row = {
            "file": path,
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to_record": fields.get("warc-refers-to"),
            "page_id": int(page_id) if page_id else None,
            "url": fields.get("warc-target-uri"),
            "payload": None if fields["warc-type"] == "revisit" else payload,
        }
        rows.append(row)
        if (size := size + len(block)) >= READ_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
