"""Serialize and parse WARC records (ISO 28500), including recovery from corrupt archives."""

import base64
import hashlib
import re
from collections.abc import Generator, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

from tillwright.llm.gzip_members import GZIP_MAGIC, GzipMember

BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 14
_MARKER_BYTES = 16


class WarcRecord(NamedTuple):
    """A validated record and its byte range in the archive."""

    start: int
    stop: int
    # Header values keyed by lowercase field name.
    fields: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A corrupt byte range in the archive and the first check that failed in it."""

    start: int
    stop: int
    problem: str


class _CorruptRecordError(Exception):
    pass


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length and omitting header fields that are None."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def recover_records(
    archive: pa.NativeFile, max_record_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, in order.

    After a failed check, reading resumes at the next gzip member or version line that starts a valid record.
    This also applies within a multi-record member, such as an archive that was gzipped as a whole.
    Its records and corrupt range then share the member's byte range, since they cannot be read independently.
    """
    pending_range = None
    for entry in _scan_entries(archive, max_record_bytes):
        if isinstance(entry, CorruptRange):
            pending_range = (pending_range or entry)._replace(stop=entry.stop)
            continue
        if pending_range:
            yield pending_range
        pending_range = None
        yield entry
    if pending_range:
        yield pending_range


def _scan_entries(
    source: pa.NativeFile | GzipMember, max_record_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield each valid record, and a corrupt range wherever a record was expected but failed to parse."""
    position, size = 0, source.size()
    while position < size:
        if (
            not isinstance(source, GzipMember)
            and source.read_at(len(GZIP_MAGIC), position) == GZIP_MAGIC
        ):
            position = yield from _scan_member_entries(
                source, position, max_record_bytes
            )
            continue
        try:
            entry = _parse_record(source, position, max_record_bytes)
        except _CorruptRecordError as error:
            entry = CorruptRange(
                position, _find_next_record_start(source, position + 1), str(error)
            )
        yield entry
        position = entry.stop


def _scan_member_entries(
    archive: pa.NativeFile, start: int, max_record_bytes: int
) -> Generator[WarcRecord | CorruptRange, None, int]:
    """Yield a gzip member's valid records, then one corrupt range if any check failed. Return the offset to resume at."""
    member = GzipMember(archive, start, window=max_record_bytes + 2 * _MAX_HEADER_BYTES)
    problem, last_valid_stop = member.problem, 0
    for entry in _scan_entries(member, max_record_bytes):
        if isinstance(entry, CorruptRange):
            problem = problem or entry.problem
        elif not member.problem or _is_valid_without_crc(entry, member):
            last_valid_stop = entry.stop
            yield entry._replace(start=start, stop=member.stop)
    # Decompressing a truncated member overruns into the next one, which may therefore start before `member.stop`.
    stop = (
        _find_next_record_start(archive, member.position_after(last_valid_stop) + 1)
        if member.problem
        else member.stop
    )
    if problem:
        yield CorruptRange(start, stop, problem)
    return stop


def _is_valid_without_crc(record: WarcRecord, member: GzipMember) -> bool:
    """Return whether a record can be trusted without the member's CRC: it has a verified block digest and another record follows."""
    algorithm = record.fields.get("warc-block-digest", "").lower().partition(":")[0]
    return algorithm in _DIGEST_ALGORITHMS and bool(
        _VERSION_LINE.match(member.read_at(_MARKER_BYTES, record.stop))
    )


def _find_next_record_start(source: pa.NativeFile | GzipMember, position: int) -> int:
    for offset in range(position, source.size(), _READ_BYTES):
        # Overlap the reads so that a marker spanning a chunk boundary is still found.
        if marker := _RECORD_START.search(
            source.read_at(_READ_BYTES + _MARKER_BYTES, offset)
        ):
            return offset + marker.start()
    return source.size()


def _parse_record(
    source: pa.NativeFile | GzipMember, start: int, max_record_bytes: int
) -> WarcRecord:
    buffer = source.read_at(_READ_BYTES, start)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptRecordError("bad_version")
    if BLANK_LINE not in buffer:
        buffer = source.read_at(_MAX_HEADER_BYTES, start)
    header, terminator, _ = buffer.partition(BLANK_LINE)
    if not terminator:
        raise _CorruptRecordError("truncated")
    fields = _parse_header_fields(header)

    length = int(fields["content-length"])
    block_start = start + len(header) + len(BLANK_LINE)
    stop = block_start + length + len(BLANK_LINE)
    if stop > source.size():
        raise _CorruptRecordError("truncated")
    if source.read_at(len(BLANK_LINE), block_start + length) != BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    if length > max_record_bytes:
        raise _CorruptRecordError("too_large")

    block = source.read_at(length, block_start)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _verify_digest(block, fields.get("warc-block-digest", ""))
    # Revisit, truncated and segmented records declare the digest of a payload that they don't fully contain.
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _verify_digest(payload, fields.get("warc-payload-digest", ""))
    return WarcRecord(start, stop, fields, payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    try:
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")[1:]
        fields = {
            name.lower(): value.strip(" \t")
            for name, value in (line.split(":", 1) for line in lines)
        }
    except ValueError as error:
        raise _CorruptRecordError("bad_header") from error
    # A truncated header merges with the next record's header, resulting in two WARC-Type fields.
    has_single_type = sum(line.lower().startswith("warc-type:") for line in lines) == 1
    if not (
        has_single_type
        and _REQUIRED_FIELDS <= fields.keys()
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _verify_digest(content: bytes, labelled_digest: str) -> None:
    """Verify a base32 or hex digest such as `sha1:VALUE`. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise _CorruptRecordError("bad_digest")
