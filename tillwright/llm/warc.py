"""Write WARC archives with payload deduplication, and read them back while quarantining corrupt byte ranges."""

import gzip
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwright.llm.batches import SLICE_BYTES, iter_text_slices
from tillwright.llm.columns import to_utf8_bytes
from tillwright.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    compute_digest,
    serialize_record,
    recover_records,
)
from tillwright.operators.skew import lookup_join, repartition_small_scan
from tillwright.session import Limit
from tillwright.sources import files
from tillwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum size of a remote archive that Spark loads whole. Larger archives are streamed through Arrow file systems.
MAX_WHOLE_ARCHIVE_BYTES = Limit("spark.tillwright.llm.maxWholeArchiveBytes", 128 << 20)

ENTRIES_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_COMPRESSION_LEVEL = 4


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    Payloads of at least `min_revisit_bytes` bytes are deduplicated: the page with the smallest id is written as a
    response and the rest as revisits of it. Each record is a separate gzip member. Naive datetimes are treated as UTC.

    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and spaces and control characters in
    URLs are percent-encoded. Null ids sort last. Rows with the same id and payload get the same record type.
    """
    # Records store SHA-1 digests, but deduplication uses SHA-256.
    payloads = repartition_small_scan(
        pages.select(
            F.col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
        )
    )
    payloads = payloads.withColumn("content", F.sha2("payload", 256))
    canonical_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias(
        "first"
    )
    payload_groups = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicate_payloads = materialize(
        payload_groups.agg(canonical_page, F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    with_canonical = lookup_join(
        payloads, duplicate_payloads, "content", "page_id", "left"
    )

    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    members = with_canonical.mapInArrow(
        partial(_encode_gzip_members, date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "member binary",
    )
    # The text writer passes bytes through unchanged, supports any file system and commits retried tasks only once.
    # It appends a separator to each row, which here restores the zero byte that `_encode_gzip_members` strips.
    writer = members.select(F.col("member").cast("string")).write
    writer.options(
        lineSep="\0", compression="none", maxRecordsPerFile=records_per_file
    ).text(output_dir)
    for name in files.list_names(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            files.move(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read a directory of plain or gzipped archives, returning one `ENTRIES_SCHEMA` row per valid record or corrupt range.

    Each record's gzip member, version line, header, length and digests are validated. Invalid bytes are
    quarantined: their row gives the location in `archive`, `start` and `stop`, and the failed check in `problem`,
    which is null for valid records. In a corrupt multi-record member, records before the corruption are still
    recovered if they have a block digest. Each archive is read by a single task with bounded memory.
    """
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    sources = archive_files.select("path", F.lit(None).cast("binary").alias("content"))
    # Always stream local files, because Hadoop rejects any file that fails its own checksum verification.
    if files.resolve_path(spark, input_dir)[0].getScheme() != "file":
        is_small = F.col("length") <= MAX_WHOLE_ARCHIVE_BYTES.of(spark)
        sources = sources.where(~is_small).unionByName(
            archive_files.where(is_small).select("path", "content")
        )
    return sources.mapInArrow(
        partial(_read_entry_batches, max_record_bytes=max_record_bytes),
        from_arrow_schema(ENTRIES_SCHEMA),
    )


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the corrupt ranges in the output of `read_archives`, with the number of bytes lost in each."""
    corrupt_ranges = entries.where(F.isnotnull("problem"))
    return corrupt_ranges.select(
        "archive",
        "start",
        "stop",
        (F.col("stop") - F.col("start")).alias("lost_bytes"),
        "problem",
    )


def page_index(entries: DataFrame) -> DataFrame:
    """Build an index of response and revisit records with their full payload size, digest and archive location.

    A revisit takes `payload_bytes` from the original response and stores that response's `page_id` in `refers_to`.
    Both are null if the response is missing. Logs a warning if any ranges were quarantined.
    """
    metadata = materialize(entries.drop("payload"))
    n_corrupt_ranges, lost_bytes = (
        quarantine_log(metadata).agg(F.count("*"), F.sum("lost_bytes")).first()
    )
    if n_corrupt_ranges:
        logger.warning(
            "Quarantined %d bytes in %d gaps of the archives.",
            lost_bytes,
            n_corrupt_ranges,
        )
    responses, revisits = (
        metadata.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals = (
        responses.join(referenced_ids, "record_id", "left_semi")
        .groupBy("record_id")
        .min("page_id", "payload_bytes")
    )
    response_lookup = materialize(
        originals.toDF("refers_to_record", "refers_to", "payload_bytes")
    )
    resolved_revisits = lookup_join(
        revisits.drop("payload_bytes"),
        response_lookup,
        "refers_to_record",
        "start",
        "left",
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        *columns, "archive", "start", "stop"
    )


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Encode each page as a gzip member, omitting the last byte (the most significant byte of the ISIZE field)."""
    for batch in batches:
        for chunk in iter_text_slices(batch["payload"]):
            pages = batch[chunk].to_pylist()
            compressed = (
                gzip.compress(_serialize_page(page, date), _COMPRESSION_LEVEL, mtime=0)
                for page in pages
            )
            # That byte is nonzero for records of 16 MiB or more, so append an empty member, which ends in zero.
            zero_terminated = (
                member + gzip.compress(b"", mtime=0) if member[-1] else member
                for member in compressed
            )
            yield pa.record_batch(
                {
                    "member": pa.array(
                        [member[:-1] for member in zero_terminated], pa.binary()
                    )
                }
            )


def _serialize_page(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['content']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    canonical_page = page["first"]
    payload = page["payload"]
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if canonical_page is None or canonical_page["page_id"] == page["page_id"]:
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(canonical_page["page_id"]),
        "WARC-Refers-To-Target-URI": _encode_target_uri(canonical_page["url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields | revisit_fields, http_header)


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read_entry_batches(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_archive(path)
            ) as archive:
                for entry in recover_records(archive, max_record_bytes):
                    row = (
                        entry._asdict()
                        if isinstance(entry, CorruptRange)
                        else _record_to_row(entry)
                    )
                    rows.append({"archive": path, **row})
                    buffered_bytes += len(path) + row.get("payload_bytes", 0)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ENTRIES_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, ENTRIES_SCHEMA)


def _open_archive(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return pa.OSFile(path.removeprefix("file:"))
    file_system, location = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), safe=":/@")
    )
    return file_system.open_input_file(location)


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    page_id = fields.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    declared_digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    return {
        "start": record.start,
        "stop": record.stop,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(page_id) if is_int64 else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "payload_digest": (
            declared_digest
            if fields["warc-type"] == "revisit"
            else compute_digest(record.payload)
        ),
        "payload_bytes": len(record.payload),
        "payload": record.payload,
    }
