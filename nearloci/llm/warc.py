"""Write web pages to Zstandard WARC archives on shared storage, and read those archives into a DataFrame."""

import io
import uuid
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.llm.documents import arrow_schema, slice_text_batches
from nearloci.llm.warc_format import (
    ArchiveError,
    Record,
    format_record,
    format_digest,
    init_archive_compression,
    read_records,
)
from nearloci.operators.joins import join_aggregate
from nearloci.session import task_count
from nearloci.storage import BUFFER_BYTES, TaskFolder, open_stream
from nearloci.workspace import SharedPath, materialize

PAGE_FIELD = "WARC-Page-ID"
SAMPLE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

# Standard WARC profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_ARCHIVE_SCHEMA = "archive string, n_records long, n_bytes long"
_RECORD_SCHEMA = """
    archive string, offset long, frame_bytes long, error string, record_id string, record_type string,
    target_uri string, refers_to_id string, payload_digest string, payload_bytes long, fields map<string, string>,
    payload binary
"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 28,
    level: int = 3,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.zst`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is stored as a
    response and the others as revisits that refer to it. Null IDs sort lowest, and ties are broken by URL. Rows that
    match on all three columns are each written, as identical records. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and other columns are ignored. Large pages are not split, and empty input produces no
    archives.

    Each archive has a compression dictionary trained on its first records and rolls over at about ``archive_bytes``.
    Files have deterministic names and contents and appear only once complete, so task retries are idempotent.

    Returns:
        A materialized manifest of the archives: ``archive`` (a URI), ``n_records`` and ``n_bytes``.
    """
    spark = pages.sparkSession
    if SharedPath(spark, output_dir).exists():
        raise FileExistsError(
            f"{output_dir} exists; archives are written to a new folder."
        )
    output_uri = SharedPath(spark, output_dir).uri()
    schema = arrow_schema(_ARCHIVE_SCHEMA)

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.sha1(payload).alias("digest"),
    )
    payloads = pages.select(page.alias("page"), payload.alias("text"))
    sizes = materialize(payloads.select("page", F.length("text").alias("n_bytes")))
    candidates = sizes.where(F.col("n_bytes") >= min_revisit_bytes).select(
        "page", "page.digest"
    )
    originals = (
        candidates.groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = (
        join_aggregate(candidates, originals, ["digest"])
        .where("page != original")
        .select("page", "original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(row, captured_at)
            for batch in slice_text_batches(batches)
            for row in batch.to_pylist()
        )
        for file_index in count():
            if not (samples := list(_take_bytes(records, SAMPLE_BYTES))):
                return
            filename = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.zst"
            )
            dictionary_frame, compressor = init_archive_compression(
                [sample[:SAMPLE_BYTES] for sample in samples], level
            )
            frames = chain(
                map(compressor.compress, samples),
                _take_bytes(map(compressor.compress, records), archive_bytes),
            )
            with TaskFolder(output_uri).publish(filename) as stream:
                frame_sizes = [
                    stream.write(frame) for frame in chain([dictionary_frame], frames)
                ]
            yield pa.record_batch(
                [
                    [f"{output_uri}/{filename}"],
                    [len(frame_sizes) - 1],
                    [sum(frame_sizes)],
                ],
                schema=schema,
            )

    # Join on page rather than payload to avoid skew from duplicate payloads and to give a retried task the same rows.
    joined = payloads.join(revisits.distinct().hint("shuffle_hash"), "page", "left")
    return materialize(
        joined.sortWithinPartitions("page").mapInArrow(write_partition, _ARCHIVE_SCHEMA)
    )


def _take_bytes(items: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    """Yield items until their total size reaches ``n_bytes``."""
    for item in items:
        yield item
        if (n_bytes := n_bytes - len(item)) <= 0:
            return


def _build_record(row: dict, captured_at: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["text"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_FIELD] = str(page["page_id"])
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = _record_id(original)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = captured_at
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return format_record(fields, http_header if original else http_header + payload)


def _record_id(page: dict) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(page.values()))).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``archive`` URI of each ``.warc.zst`` file under a directory or glob pattern."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
        .load(path)
    )
    return files.select(F.col("_metadata.file_path").alias("archive"))


def read_archives(
    archives: DataFrame, with_payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Stream the files in the ``archive`` column frame by frame, returning one row per record.

    Headers, lengths, checksums and digests are validated. In ``strict`` mode, corrupt data fails the job with its
    file and offset; otherwise it produces a row with ``error`` set. Files listed more than once are read only once.

    Returns:
        ``archive``, ``offset``, ``frame_bytes``, ``error``, ``record_id``, ``record_type``, ``target_uri``,
        ``refers_to_id``, ``payload_digest`` (in hex: the payload's SHA-1, or the declared digest for a revisit),
        ``payload_bytes``, all header ``fields`` keyed by lowercase name and, if requested, the ``payload``.
    """
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            rows, n_bytes = [], 0
            with open_stream(archive) as stream:
                for offset, frame_bytes, record in read_records(
                    io.BufferedReader(stream, BUFFER_BYTES)
                ):
                    if isinstance(record, ArchiveError) and strict:
                        raise ArchiveError(f"{archive} at byte {offset}: {record}")
                    location = {
                        "archive": archive,
                        "offset": offset,
                        "frame_bytes": frame_bytes,
                    }
                    rows.append(location | _record_to_row(record, with_payloads))
                    if (
                        n_bytes := n_bytes
                        + frame_bytes
                        + rows[-1].get("payload_bytes", 0)
                    ) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    archive_uris = archives.select("archive").dropna().distinct()
    return archive_uris.repartition(task_count(archives.sparkSession)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _record_to_row(record: Record | ArchiveError, with_payload: bool) -> dict:
    if isinstance(record, ArchiveError):
        return {"error": str(record)}
    return {
        "record_id": record.fields["warc-record-id"],
        "record_type": record.fields["warc-type"],
        "target_uri": record.fields.get("warc-target-uri"),
        "refers_to_id": record.fields.get("warc-refers-to"),
        "payload_digest": record.digest.hex() if record.digest else None,
        "payload_bytes": len(record.payload),
        "fields": record.fields,
        "payload": record.payload if with_payload else None,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, filling in each revisit's payload from the response it refers to.

    The output has ``page_id``, ``target_uri``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``payload`` and
    ``refers_to`` (the response's page ID). The last three are null for a revisit with no matching response.
    """
    page_id = F.col("fields")[PAGE_FIELD.lower()].try_cast("long")
    records = materialize(records.withColumn("page_id", page_id).drop("fields"))
    common_cols = ["page_id", "target_uri", "record_type", "payload_digest"]
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_id",
        "payload_digest",
        "payload_bytes",
        "payload",
        "page_id AS refers_to",
    ).dropDuplicates(["refers_to_id"])
    revisits = records.where("record_type = 'revisit'").select(
        *common_cols, "refers_to_id"
    )
    revisits = join_aggregate(
        revisits, originals, ["refers_to_id", "payload_digest"], "left"
    ).drop("refers_to_id")
    return responses.select(*common_cols, "payload_bytes", "payload").unionByName(
        revisits, allowMissingColumns=True
    )
