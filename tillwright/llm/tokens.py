"""Token counts per document, attributed to its fields or sections.

Tokens can cross section boundaries, so encoding sections separately would count tokens that a model never sees.
Instead, each full text is encoded once and the token character spans are joined to the section spans.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwright.llm.batches import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    records,
    is_run_start,
    iter_text_slices,
)
from tillwright.llm.columns import sanitize_utf8, let, empty_if_null, expand_struct

# How to attribute a token that overlaps multiple sections: to the first section, to the section with the
# largest character overlap (ties go to the first), or to each section in proportion to its overlap.
ATTRIBUTION_RULES = ("first", "majority", "proportional")
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Whitespace is matched in chunks to avoid a stack overflow on long runs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64})*\s{1,64}(?!\S)|\s+"""

_MAX_VOCABULARY_BYTES = 64 << 20
_SECTIONS_TYPE = "array<struct<name: string, start: int, stop: int>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unassigned long,"
    " sections array<struct<name: string, start: int, stop: int, tokens: double>>"
)

# Maps texts to (token count per text, token starts, token stops), as character offsets into the concatenated texts.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def count_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: str = "majority",
    vocabulary: str | None = None,
) -> DataFrame:
    """Count the tokens in each full text and attribute them to its sections using one of `ATTRIBUTION_RULES`.

    `sections` is an array of (name, start, stop) with zero-based, half-open character offsets. By default, each
    line is a section, including its line break. Sections may be unordered and have gaps. They are clipped to the
    text, and any overlap goes to the section that starts first. `vocabulary` is a `.tiktoken`, `tokenizers`
    `.json` or SentencePiece `.model` file readable by the driver. The default is loaded from TOKENIZER_DIR.

    Adds `n_tokens`; the sorted `sections`, each with its `tokens`; `n_crossing`, the number of tokens that overlap
    multiple sections; and `n_unassigned`, the number in no section. Section and unassigned counts sum to `n_tokens`.

    Null and empty texts have zero tokens, null sections are treated as absent, and special token strings
    are encoded as ordinary text. Rows are processed independently, without a shuffle.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}.")
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    loaders = {
        ".tiktoken": _load_tiktoken_encoder,
        ".json": _load_huggingface_encoder,
        ".model": _load_sentencepiece_encoder,
    }
    load_encoder = loaders.get(path.suffix)
    if load_encoder is None or path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is not a .tiktoken, .json or .model vocabulary of up to 64 MiB."
        )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    split_by_line = sections is None

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        attribute_tokens = partial(
            _attribute_tokens,
            encode=load_encoder(broadcast_vocabulary.value),
            rule=rule,
        )
        for texts, batch_sections in batches:
            results = [
                attribute_tokens(
                    texts[chunk], None if split_by_line else batch_sections[chunk]
                )
                for chunk in iter_text_slices(texts)
            ]
            yield pa.concat_arrays(results)

    input_sections = (
        F.array().cast(_SECTIONS_TYPE)
        if split_by_line
        else F.coalesce(sections.cast(_SECTIONS_TYPE), F.array())
    )
    valid_sections = F.filter(
        input_sections,
        lambda section: section["start"].isNotNull() & section["stop"].isNotNull(),
    )
    # Mark the UDF as nondeterministic so that filtering on the counts doesn't encode the texts twice.
    return expand_struct(
        docs, count_tokens_udf.asNondeterministic()(sanitize_utf8(), valid_sections)
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
    vocabulary: str | None = None,
) -> DataFrame:
    """Concatenate `fields` into `text`, treating nulls as empty, and run `count_tokens` with one section per field."""
    values = [empty_if_null(F.col(field).cast("string")) for field in fields]

    def build_sections(lengths: Column) -> Column:
        def build_section(name: Column, index: Column) -> Column:
            start = F.aggregate(
                F.slice(lengths, 1, index),
                index * len(separator),
                lambda acc, length: acc + length,
            )
            return F.struct(name, start, start + lengths[index])

        return F.transform(F.lit(list(fields)), build_section)

    sections = let(F.array(*map(F.length, values)), build_sections)
    docs = df.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": sections}
    )
    return count_tokens(docs, F.col("sections"), rule, vocabulary)


def _attribute_tokens(
    texts: pa.Array, sections: pa.ListArray | None, encode: Encoder, rule: str
) -> pa.StructArray:
    n_tokens, token_start, token_stop = encode(texts)
    data, byte_offsets = get_bytes_and_offsets(texts)
    char_offsets = _byte_to_char_offsets(data)
    text_offsets = char_offsets[byte_offsets]
    section_text_idx, names, start, stop = (
        _split_line_sections(data, byte_offsets, char_offsets)
        if sections is None
        else _normalize_sections(sections, text_offsets)
    )

    # Sections are sorted and disjoint, so two binary searches find the range that overlaps each token.
    nonempty_idx = np.flatnonzero(start < stop)
    first_overlap = np.searchsorted(stop[nonempty_idx], token_start, "right")
    n_overlaps = np.maximum(
        np.searchsorted(start[nonempty_idx], token_stop) - first_overlap, 0
    )
    token_counts = np.bincount(
        nonempty_idx[first_overlap[n_overlaps == 1]], minlength=len(start)
    ).astype(float)

    crossing_idx = np.flatnonzero(n_overlaps > 1)
    token_idx = np.repeat(crossing_idx, n_overlaps[crossing_idx])
    section_idx = nonempty_idx[
        concat_ranges(first_overlap[crossing_idx], n_overlaps[crossing_idx])
    ]
    overlap_chars = np.minimum(token_stop[token_idx], stop[section_idx]) - np.maximum(
        token_start[token_idx], start[section_idx]
    )
    token_counts += np.bincount(
        section_idx, _shares(token_idx, overlap_chars, rule), len(start)
    )

    token_text_idx = np.repeat(np.arange(len(texts)), n_tokens)
    relative_spans = {
        "start": (start - text_offsets[section_text_idx]).astype(np.int32),
        "stop": (stop - text_offsets[section_text_idx]).astype(np.int32),
    }
    return records(
        n_tokens=n_tokens,
        n_crossing=np.bincount(token_text_idx[crossing_idx], minlength=len(texts)),
        n_unassigned=np.bincount(token_text_idx[n_overlaps == 0], minlength=len(texts)),
        sections=to_list_array(
            records(name=names, **relative_spans, tokens=token_counts),
            section_text_idx,
            len(texts),
        ),
    )


def _shares(token_idx: np.ndarray, overlap_chars: np.ndarray, rule: str) -> np.ndarray:
    """Return the fraction of a token attributed to each overlapping section, given the overlap lengths."""
    is_group_start = is_run_start(token_idx)
    if rule == "proportional":
        group_ids = np.cumsum(is_group_start)
        return overlap_chars / np.bincount(group_ids, overlap_chars)[group_ids]
    priority_order = (
        np.arange(len(token_idx))
        if rule == "first"
        else np.lexsort((-overlap_chars, token_idx))
    )
    return np.bincount(priority_order[is_group_start], minlength=len(token_idx))


def _split_line_sections(
    data: np.ndarray, byte_offsets: np.ndarray, char_offsets: np.ndarray
) -> tuple:
    """Return the text index, section name, start and stop of each line."""
    line_bounds = np.union1d(byte_offsets, np.flatnonzero(data == ord("\n")) + 1)
    text_idx = np.searchsorted(byte_offsets, line_bounds[:-1], "right") - 1
    return (
        text_idx,
        pa.repeat("line", len(text_idx)),
        char_offsets[line_bounds[:-1]],
        char_offsets[line_bounds[1:]],
    )


def _normalize_sections(sections: pa.ListArray, text_offsets: np.ndarray) -> tuple:
    """Return the text index, name, start and stop of each section, sorted, clipped to its text and made disjoint."""
    flattened = sections.flatten()
    text_idx = np.repeat(np.arange(len(sections)), sections.value_lengths().to_numpy())
    start, stop = (
        text_offsets[text_idx]
        + np.clip(
            flattened.field(field_name).to_numpy(), 0, np.diff(text_offsets)[text_idx]
        )
        for field_name in ("start", "stop")
    )
    order = np.lexsort((start, text_idx))
    running_max_stop = np.maximum.accumulate(np.maximum(start, stop)[order])
    return (
        text_idx,
        flattened.field("name").take(order),
        np.maximum(start[order], np.append(0, running_max_stop)[:-1]),
        running_max_stop,
    )


def _byte_to_char_offsets(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte offset to the number of characters that start before it."""
    return counts_to_offsets(data & 0xC0 != 0x80)


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        token_ids = [
            encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts.to_pylist()
        ]
        # Tokens cover the bytes contiguously. A token containing part of a character spans that whole character.
        token_bounds = counts_to_offsets(token_byte_lengths[np.concatenate(token_ids)])
        char_offsets = _byte_to_char_offsets(get_bytes_and_offsets(texts)[0])
        return (
            np.array(list(map(len, token_ids))),
            char_offsets[token_bounds[:-1] + 1] - 1,
            char_offsets[token_bounds[1:]],
        )

    return encode


def _load_huggingface_encoder(content: bytes) -> Encoder:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(
        _encode_each,
        lambda text: tokenizer.encode(text, add_special_tokens=False).offsets,
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=content)

    def get_token_spans(text: str) -> list[tuple[int, int]]:
        # The dummy prefix and a character's leading byte tokens have zero width. Widen them to span that character.
        offsets = processor.encode(text, return_type="offset_mapping")["offsets"]
        return [(start, max(stop, start + 1)) for start, stop in offsets]

    return partial(_encode_each, get_token_spans)


def _encode_each(
    get_token_spans: Callable[[str], list], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    spans, text_offset = [], 0
    for text in texts.to_pylist():
        spans.append(
            text_offset
            + np.array(get_token_spans(text), np.int64)
            .reshape(-1, 2)
            .clip(max=len(text))
        )
        text_offset += len(text)
    return np.array(list(map(len, spans))), *np.concatenate(spans).T
