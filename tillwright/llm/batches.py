"""Working on Arrow batches inside tasks, a bounded number of bytes at a time."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Array code needs several words of memory per byte of text, so a batch is taken in slices of about this size.
SLICE_BYTES = 1 << 20

_SPACE = ord(" ")
# Lower-cases A-Z and turns all other ASCII but digits into spaces. Bytes of other characters stay.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE
    for byte in bytes(range(256)).lower()
)


class TokenizedTexts(NamedTuple):
    """The words of some texts, in order."""

    values: pa.BinaryArray
    # For each word, the number of its text, and its byte range in that text.
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts at ASCII other than letters and digits, with A-Z in lower case."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    folded = data.tobytes().translate(_NORMALIZATION_TABLE)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(folded, np.uint8) != _SPACE, prepend=False)
    )
    start, stop = edges[0::2], edges[1::2]
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(stop - start)),
        pa.py_buffer(folded.translate(None, b" ")),
    ]
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))
    origin = offsets[text]
    return TokenizedTexts(
        pa.Array.from_buffers(pa.binary(), len(start), buffers),
        text,
        start - origin,
        stop - origin,
    )


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Each word's place in a vocabulary, or -1."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and the offsets between them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices of whole texts that hold about `SLICE_BYTES` each."""
    return iter_weighted_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh less than `limit` without their last item."""
    if len(weights):
        starts = np.flatnonzero(is_run_start((np.cumsum(weights) - weights) // limit))
        yield from (
            slice(start, stop)
            for start, stop in pairwise([*starts.tolist(), len(weights)])
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by numeric keys anew, so that no group is spread over two of them."""
    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*unfinished, batch])
        if not rows.num_rows:
            continue
        last = np.flatnonzero(is_run_start(*(rows[key].to_numpy() for key in keys)))[-1]
        if last:
            yield rows[:last]
        unfinished = [rows[last:]]
    yield from unfinished


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def to_list_array(values: pa.Array, row: np.ndarray, rows: int) -> pa.ListArray:
    """One list per row, from values that are ordered by the `row` they belong to."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row, minlength=rows)), values
    )


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def merge_spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that touch become one."""
    order = np.argsort(start, kind="stable")
    start = start[order]
    reach = np.maximum.accumulate(stop[order])
    opens = np.ones(len(start), bool)
    opens[1:] = start[1:] > reach[:-1]
    return start[opens], reach[np.roll(opens, -1)]
