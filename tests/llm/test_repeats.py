import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, records, values
from tillwright.llm import queries
from tillwright.llm.repeats import MAX_ANCHOR_FRAGMENTS, remove_repeats
from tillwright.llm.suffix_sort import lcp_array, is_s_type, suffix_array


def brute_force_remove_repeats(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2], strict=True)),
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def collect_spans_and_bytes(result_df) -> list[tuple[list[tuple[int, int]], bytes]]:
    return [
        ([(span["start"], span["stop"]) for span in row["removed_spans"]], row["kept"])
        for row in records(result_df, "doc_id")
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=70).map(bytes),
    st.integers(1, 80),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_order]
    assert sorted(suffix_order) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert lcp_array(data, suffix_order, depth).tolist() == expected_lcp


def test_suffix_is_s_type_only_if_smaller_than_next_suffix():
    text = b"mississippi"
    assert is_s_type(np.frombuffer(text, np.uint8)).tolist() == [
        text[i:] < text[i + 1 :] for i in range(len(text))
    ]


@pytest.mark.parametrize(
    ("size", "anchor", "crowd"), [(100, 32, 4096), (12, 5, 4096), (12, 3, 2)]
)
def test_remove_repeats_matches_brute_force(spark, configure, size, anchor, crowd):
    configure(MAX_ANCHOR_FRAGMENTS, crowd)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng = random.Random(size)
    passages = [random_text(rng, rng.randint(3, 40)) for _ in range(6)] + [
        "é" * 70,
        "ab" * 90,
        "\0" * 101,
        "x" * 100,
    ]
    texts = [
        "".join(
            rng.choice([*passages, random_text(rng, 9)])[rng.randrange(3) :]
            for _ in range(4)
        )
        for _ in range(50)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:3], *passages]
    assert collect_spans_and_bytes(
        remove_repeats(create_docs_df(spark, texts), size, anchor)
    ) == brute_force_remove_repeats(texts, size)


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = random_text(random.Random(1), 40)[:100]
    texts = [
        passage[:50],
        passage[50:],
        passage,
        f"[{passage[:99]}]",
        f"<{passage}>",
        "z" * 100,
        "y" * 101,
    ]
    actual = [
        spans
        for spans, _ in collect_spans_and_bytes(
            remove_repeats(create_docs_df(spark, texts))
        )
    ]
    assert actual == [[], [], [], [], [(1, 101)], [], [(1, 101)]]


def test_finds_repeats_at_end_of_long_text(spark):
    long_text = random_text(random.Random(2), 60_000)
    texts = [long_text + long_text[:150], long_text[-130:]]
    assert collect_spans_and_bytes(
        remove_repeats(create_docs_df(spark, texts))
    ) == brute_force_remove_repeats(texts, 100)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = random_text(random.Random(3), 30)
    docs_df = with_clashing_columns(
        create_df(spark, DOCS_SCHEMA, [(None, text), (7, text), (7, text), (8, None)]),
        "kept",
        "removed_spans",
    )
    result_df = remove_repeats(docs_df)
    assert values(result_df, "doc_id", "kept") == [
        (None, b""),
        (7, text.encode()),
        (7, text.encode()),
        (8, b""),
    ]
    assert (
        preserves_clashing_columns(result_df)
        and remove_repeats(docs_df.limit(0)).count() == 0
    )


def test_repeated_spans_report_on_sample_corpus(spark, tiny_tables):
    texts = [row["text"] for row in records(queries.read(spark, tiny_tables), "doc_id")]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for text, (spans, remaining) in zip(
            texts, brute_force_remove_repeats(texts, 100), strict=True
        )
    ]
    assert [
        row[1:] for row in values(queries.repeated_spans(spark, tiny_tables), "*")
    ] == expected
