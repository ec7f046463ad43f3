"""Detect and remove test set contamination in training documents.

Words are runs of ASCII letters, digits and characters from any other script, with A-Z lowercased.
Test items are indexed in a suffix automaton, and documents are matched against it within their own
partition. The corpus is never shuffled, so a passage shared by many documents cannot become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.sql import unique_column_name
from tillwright.llm.automaton import SuffixAutomaton
from tillwright.llm.batches import (
    TokenizedTexts,
    merge_spans,
    to_list_array,
    records,
    is_run_start,
    split_words,
    iter_text_slices,
    lookup_word_ids,
)
from tillwright.llm.chains import CheckpointChain
from tillwright.llm.columns import (
    SPANS_TYPE,
    empty_if_null,
    total_span_length,
    to_utf8_bytes,
    remove_spans,
)
from tillwright.session import Limit

# Approximate maximum bytes of test items per automaton. Larger test sets need one corpus pass per automaton.
MAX_AUTOMATON_BYTES = Limit("spark.tillwright.llm.maxAutomatonBytes", 8 << 20)

_FINDINGS_SCHEMA = f"n_words: long, longest: int, hit_words: {SPANS_TYPE}, hit_bytes: {SPANS_TYPE}, items: array<string>"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging a document as contaminated.

    A hit is a match of `window` consecutive words, or of an entire item if it is shorter.
    A document is contaminated when hits cover at least `percent` percent of its words.
    """

    window: int = 13
    percent: float = 5

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must be positive.")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Match each document's full text against the test `items`, a DataFrame of `item_id` and `text`.

    Adds the following columns:

    - `n_words`: the number of words in the document.
    - `n_hit`: the number of words covered by hits.
    - `hit_spans`: the byte ranges of the hits.
    - `longest_match`: the length of the longest run of words shared with an item.
    - `item_ids`: the distinct IDs of the matched items, as sorted strings.
    - `contaminated`: true if there are hits and their coverage reaches the threshold.

    Null and empty texts have no words: such documents are clean, and such items never match. An item with
    a null ID can match but is omitted from `item_ids`. Items are deduplicated, and duplicate documents get
    identical results.
    """
    findings_name = unique_column_name(docs, "findings")
    findings = F.col(findings_name)
    empty_findings = F.struct(F.lit(0), F.lit(0), F.array(), F.array(), F.array()).cast(
        f"struct<{_FINDINGS_SCHEMA}>"
    )
    scanned_df = docs.withColumn(findings_name, empty_findings)
    checkpoints = CheckpointChain(docs.sparkSession)
    for block_index, block in enumerate(_partition_items(items)):
        # Checkpoint between passes so that a task holds only one automaton in memory at a time.
        scanned_df = (
            checkpoints.store(scanned_df.select, "*") if block_index else scanned_df
        )
        scanned_df = scanned_df.withColumn(
            findings_name,
            _scan_texts(_ContaminationScanner(block, thresholds.window), findings),
        )

    n_hit = total_span_length(findings["hit_words"])
    result_columns = {
        "n_words": findings["n_words"],
        "n_hit": n_hit,
        "hit_spans": findings["hit_bytes"],
        "longest_match": findings["longest"],
        "item_ids": F.sort_array(F.array_distinct(findings["items"])),
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= thresholds.percent * findings["n_words"]),
    }
    return scanned_df.withColumns(result_columns).drop(findings_name)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop contaminated documents and remove hit spans from the `text` of the rest.

    Rows without hits are unchanged. If `docs` has an `n_chars` column, it is recomputed for modified texts.
    """
    scanned_df = find_contamination(
        docs.select("text", F.struct("*").alias("whole")), items, thresholds
    )
    cleaned_text = remove_spans(to_utf8_bytes(), F.col("hit_spans")).cast("string")
    cleaned_row = F.col("whole").withField("text", cleaned_text)
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", F.length(cleaned_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("n_hit") > 0, cleaned_row).otherwise(F.col("whole"))
    return (
        scanned_df.filter(~F.col("contaminated"))
        .select(output_row.alias("whole"))
        .select("whole.*")
    )


def _partition_items(items: DataFrame) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks, hash-partitioning until each fits the size limit or has only one item."""
    max_bytes = MAX_AUTOMATON_BYTES.of(items.sparkSession)
    pending = [
        (
            items.select(
                F.col("item_id").cast("string"), empty_if_null().alias("text")
            ).distinct(),
            0,
        )
    ]
    while pending:
        block_df, depth = pending.pop()
        num_items, size_bytes = block_df.agg(
            F.count("*"), F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()
        if num_items <= 1 or size_bytes <= max_bytes:
            yield block_df.toArrow()
        else:
            num_partitions = 1 + size_bytes * 5 // (max_bytes * 4)
            partition_id = F.pmod(
                F.xxhash64(F.lit(depth), F.isnull("item_id"), "item_id", "text"),
                F.lit(num_partitions),
            )
            pending += [
                (block_df.filter(partition_id == i), depth + 1)
                for i in range(num_partitions)
            ]


class _ContaminationScanner:
    """Matches texts against a suffix automaton built from one block of test items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        word_ids_by_item = np.split(
            encoded.indices.to_numpy(),
            np.searchsorted(words.text, np.arange(1, items.num_rows)),
        )
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()
        self.automaton = SuffixAutomaton(word_ids_by_item, window)

    def findings(self, texts: pa.Array, previous: pa.StructArray) -> pa.StructArray:
        """Match the texts against this block and merge the results with the findings from previous blocks."""
        words = split_words(texts)
        longest, last_word, window_states = self._stream(words, len(texts))
        hit_lengths = self.automaton.window_words(window_states)
        word_offsets = np.searchsorted(words.text, np.arange(len(texts) + 1))

        # Leave a one-word gap between texts so that hits in adjacent texts are not merged.
        previous_hits = previous.field("hit_words").flatten()
        previous_text_idx = _parent_indices(previous.field("hit_words"))
        shift, stop = (
            word_offsets[previous_text_idx] + previous_text_idx,
            last_word + words.text[last_word] + 1,
        )
        start, stop = merge_spans(
            np.append(
                stop - hit_lengths, shift + previous_hits.field("start").to_numpy()
            ),
            np.append(stop, shift + previous_hits.field("stop").to_numpy()),
        )
        text_idx = (
            np.searchsorted(word_offsets + np.arange(len(word_offsets)), start, "right")
            - 1
        )
        start, stop = start - text_idx, stop - text_idx

        def to_span_lists(start: np.ndarray, stop: np.ndarray) -> pa.ListArray:
            return to_list_array(
                records(start=start.astype(np.int32), stop=stop.astype(np.int32)),
                text_idx,
                len(texts),
            )

        return records(
            n_words=np.diff(word_offsets),
            longest=np.maximum(longest, previous.field("longest").to_numpy()),
            hit_words=to_span_lists(
                start - word_offsets[text_idx], stop - word_offsets[text_idx]
            ),
            hit_bytes=to_span_lists(words.start[start], words.stop[stop - 1]),
            items=self._listed(
                words.text[last_word], window_states, previous.field("items")
            ),
        )

    def _listed(
        self, text_idx: np.ndarray, window: np.ndarray, previous_ids: pa.ListArray
    ) -> pa.ListArray:
        """Return each text's previous item IDs, followed by the IDs of the items it matched in this block."""
        text_idx, item_idx = self.automaton.items_behind(text_idx, window)
        ids = pa.concat_arrays([previous_ids.flatten(), self.item_ids.take(item_idx)])
        matches = (
            pa.record_batch(
                {"text": np.append(_parent_indices(previous_ids), text_idx), "id": ids}
            )
            .drop_null()
            .sort_by("text")
        )
        return to_list_array(
            matches["id"], matches["text"].to_numpy(), len(previous_ids)
        )

    def _stream(
        self, words: TokenizedTexts, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's longest match length, and the last word index and state of every matched window."""
        # Out-of-vocabulary words are all equivalent, so a single -1 replaces each run of them. It also separates texts.
        word_ids = lookup_word_ids(words.values, self.vocabulary)
        in_vocab_idx = np.flatnonzero(word_ids >= 0)
        positions = np.arange(len(in_vocab_idx))
        positions += np.cumsum(
            is_run_start(in_vocab_idx - positions, words.text[in_vocab_idx])
        )
        stream = np.full(positions[-1] + 1 if len(positions) else 0, -1)
        stream[positions] = word_ids[in_vocab_idx]

        states, lengths = self.automaton.matches(stream)
        window_ends, window_states = self.automaton.windows_in(states, lengths)
        longest = np.zeros(num_texts, np.int32)
        np.maximum.at(longest, words.text[in_vocab_idx], lengths[positions])
        return (
            longest,
            in_vocab_idx[np.searchsorted(positions, window_ends)],
            window_states,
        )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _scan_texts(scanner: _ContaminationScanner, previous_findings: Column) -> Column:
    @F.arrow_udf(f"struct<{_FINDINGS_SCHEMA}>")
    def scan(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                scanner.findings(texts[batch_slice], findings[batch_slice])
                for batch_slice in iter_text_slices(texts)
            ]
        )

    # Mark the UDF as nondeterministic so that filtering on the findings doesn't evaluate it twice.
    return scan.asNondeterministic()(empty_if_null(), previous_findings)
