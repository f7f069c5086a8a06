"""Write web pages as WARC archives and read archives record by record.

An archive folder contains ``archives/*.warc.gz`` and a Parquet ``manifest``, which is written last.
"""

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    sha2,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starweave import filesystem
from starweave.llm import ragged
from starweave.llm.documents import text_bytes
from starweave.llm.files import create_file, open_file
from starweave.llm.tasks import Batches, map_batches, store
from starweave.llm.warc_format import (
    DamagedArchive,
    Record,
    compress_record,
    read_members,
)
from starweave.plans.joins import lookup
from starweave.session import shuffle_partitions

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

# An extension field, which other readers ignore.
PAGE_ID_FIELD = "Page-ID"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveParams:
    """Minimum payload size for deduplication, file rollover size and gzip compression level."""

    min_revisit_bytes: int = 100
    file_bytes: int = 1 << 30
    compression_level: int = 6


def write_archives(
    pages: DataFrame, folder: str, params: ArchiveParams = ArchiveParams()
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder and return the ``file`` URIs.

    The payload is the UTF-8 HTML, with no size limit, or empty if null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response
    record and the rest get revisit records. Null ids sort last and ties are broken by URL; rows
    with the same id and URL as the response are also responses. A null URL is written as
    ``about:blank``, and invalid URI characters are percent-encoded. Empty input writes no archives.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds archives")
    page_id = col("page_id").cast("long")
    url = coalesce("url", lit("about:blank"))
    hashed_pages = pages.select(
        struct(
            page_id.isNull().alias("lacks_id"),
            page_id.alias("id"),
            url.cast("binary").alias("url"),
        ).alias("page"),
        text_bytes("html").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    duplicates = store(
        hashed_pages.where(length("payload") >= params.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("count"))
        .where(col("count") > 1)
    )
    # Sort deterministically so that task retries write identical files.
    records = lookup(
        hashed_pages, duplicates.drop("count"), "digest", counts=duplicates
    )
    records = records.sortWithinPartitions("page.id", "page.url", "digest")

    uri = filesystem.get_qualified_uri(spark, f"{folder}/archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest_schema = "name string, n_records bigint, n_bytes bigint"
    manifest = map_batches(records, _write_files, manifest_schema, uri, date, params)
    manifest.write.parquet(f"{folder}/manifest")
    return read_archive_manifest(spark, folder)


def read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file`` URIs from the manifest of a folder written by ``write_archives``."""
    uri = filesystem.get_qualified_uri(spark, f"{folder}/archives")
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.select(concat(lit(f"{uri}/"), "name").alias("file"))


def find_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each ``file`` matching ``*.warc.gz`` under a path; needs no manifest."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    return files.select(col("_metadata.file_path").alias("file"))


def read_archives(files: DataFrame, strict: bool = True) -> DataFrame:
    """Read each ``file`` into ``RECORD_SCHEMA`` rows. Each task streams one file at a time.

    Gzip checksums, framing and digests are all verified. Corruption fails the job if ``strict``;
    otherwise it produces a row with only ``file``, ``offset`` and ``problem``. Reading resumes at
    the next record unless the gzip stream is corrupt, since the next boundary is then unknown.
    """
    n_tasks = min(max(files.count(), 1), shuffle_partitions(files.sparkSession))
    paths = files.select("file").repartition(n_tasks)
    return map_batches(
        paths, _read_files, from_arrow_schema(RECORD_SCHEMA).simpleString(), strict
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per page record.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the size and page id of the referenced
    response. Both are null if that response is missing from ``records`` or its digest differs.
    """
    pages = store(
        records.where(col("record_type").isin("response", "revisit")).select(
            "page_id",
            length("payload").cast("long").alias("stored_bytes"),
            lower(substring_index("payload_digest", ":", -1)).alias("payload_digest"),
            "record_type",
            coalesce("refers_to_record", "record_id").alias("response_id"),
        )
    )
    is_response = col("record_type") == "response"
    join_keys = ["response_id", "payload_digest"]
    responses = pages.where(is_response)
    revisits = pages.where(~is_response)
    revisit_counts = revisits.groupBy(*join_keys).count()
    targets = store(
        responses.groupBy(*join_keys)
        .agg(
            F.min("stored_bytes").alias("payload_bytes"),
            F.min("page_id").alias("refers_to"),
        )
        .join(revisit_counts, join_keys)
    )
    resolved = lookup(revisits, targets, join_keys, counts=targets)
    return (
        responses.withColumn("payload_bytes", col("stored_bytes"))
        .unionByName(resolved, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def _write_files(
    batches: Batches, uri: str, date: str, params: ArchiveParams
) -> Batches:
    members = (
        _build_page_record(row, date, params.compression_level)
        for batch in ragged.split_batches_by_bytes(batches, "payload", BATCH_BYTES)
        for row in batch.to_pylist()
    )
    for file_index in count():
        if (member := next(members, None)) is None:
            return
        name = f"{TaskContext.get().partitionId():07}-{file_index:05}.warc.gz"
        n_records = n_bytes = 0
        with create_file(f"{uri}/{name}") as stream:
            while member is not None:
                stream.write(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                member = next(members, None) if n_bytes < params.file_bytes else None
        yield pa.record_batch(
            {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _build_page_record(row: dict, date: str, compression_level: int) -> bytes:
    page = row["page"]
    original = row["original"] or row["page"]
    digest = row["digest"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["id"],
    }
    http_header = HTTP_HEADER.format(len(row["payload"])).encode()
    if original == page:
        return compress_record(fields, http_header + row["payload"], compression_level)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return compress_record(fields | revisit_fields, http_header, compression_level)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id that is stable across tasks and retries."""
    name = f"{_target_uri(page)} {page['id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation)


def _read_files(batches: Batches, strict: bool) -> Batches:
    rows, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        for row, size in _read_file(uri):
            if strict and "problem" in row:
                raise DamagedArchive(f"{uri}: {row['problem']}")
            rows.append({"file": uri, **row})
            if (n_bytes := n_bytes + size) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_file(uri: str) -> Iterator[tuple[dict, int]]:
    """Yield the row and decompressed size of each record in a file."""
    with open_file(uri) as stream:
        try:
            for offset, member in read_members(stream):
                yield {"offset": offset, **_member_to_row(member)}, len(member)
        except DamagedArchive as error:
            yield {"problem": str(error)}, 0


def _member_to_row(member: bytes) -> dict:
    try:
        record = Record.parse(member)
        record.verify()
    except DamagedArchive as error:
        return {"problem": str(error)}
    page_id = record.fields.get(PAGE_ID_FIELD.lower(), "")
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "refers_to_record": record.fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": record.fields.get("warc-target-uri"),
        "date": record.fields.get("warc-date"),
        "payload_digest": record.fields.get("warc-payload-digest"),
        "payload": record.payload,
    }
