import hashlib
import pickle
import random
import re
from collections import defaultdict
from itertools import product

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
    list_intermediate_tables,
    with_clashing_columns,
)
from tests.support import create_df, get_physical_plan, records, values
from tillwright.llm import queries
from tillwright.llm.automaton import SuffixAutomaton
from tillwright.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    texts: list[str | None], items: list[tuple], window: int
) -> list[tuple]:
    """Return the word count, matched word count, matched item IDs and contamination flag for each text."""
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, words_of(text)) for item_id, text in items if words_of(text)
    ):
        for start in range(max(1, len(words) - window + 1)):
            ngram_index[words[start : start + window]].add(item_id)
    results = []
    for words in map(words_of, texts):
        spans = [
            (i, i + size)
            for size in set(map(len, ngram_index))
            for i in range(len(words) - size + 1)
        ]
        spans = [
            (start, stop) for start, stop in spans if words[start:stop] in ngram_index
        ]
        num_matched = len({position for span in spans for position in range(*span)})
        ids = {
            str(item)
            for start, stop in spans
            for item in ngram_index[words[start:stop]]
            if item is not None
        }
        results.append(
            (
                len(words),
                num_matched,
                sorted(ids),
                0 < num_matched and len(words) <= 20 * num_matched,
            )
        )
    return results


@settings(deadline=None, database=None, max_examples=500)
@given(
    items=st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=5),
    stream=st.lists(st.integers(-1, 3), max_size=25),
    lane_words=st.integers(1, 30),
)
def test_automaton_finds_longest_matches_and_maps_windows_to_items(
    items, stream, lane_words
):
    def contains(item: list[int], ngram: list[int]) -> bool:
        return any(
            item[start : start + len(ngram)] == ngram for start in range(len(item))
        )

    automaton = SuffixAutomaton(items, window=4)
    assert len(automaton.link) <= 1 + 2 * sum(map(len, items))
    states, lengths = automaton.matches(np.array(stream, np.int64), lane_words)
    positions, item_indices = automaton.items_behind(
        *automaton.windows_in(states, lengths)
    )
    for end in range(len(stream)):
        ngrams = [stream[start : end + 1] for start in range(end + 1)]
        assert lengths[end] == max(
            (len(ngram) for ngram in ngrams for item in items if contains(item, ngram)),
            default=0,
        )
        expected = {
            i
            for i, item in enumerate(items)
            for ngram in ngrams
            if len(ngram) == min(4, len(item)) and contains(item, ngram)
        }
        assert item_indices[positions == end].tolist() == sorted(expected)


@pytest.mark.parametrize(
    "item", [range(1_000), [7] * 1_000], ids=["different words", "one word"]
)
def test_match_continues_across_lane_boundaries(item):
    _, lengths = SuffixAutomaton([item], window=13).matches(
        np.array([-1, *item, -1, *item[:40]])
    )
    assert lengths.tolist() == [*range(1_001), *range(41)]


def test_items_with_common_prefix_are_reported_once_per_text():
    prefix = list(range(100))
    automaton = SuffixAutomaton([[*prefix, 100 + i] for i in range(600)], window=13)
    positions, windows = automaton.windows_in(
        *automaton.matches(np.array([*prefix, -1] * 50))
    )
    text_indices, item_indices = automaton.items_behind(positions // 101, windows)
    assert list(zip(text_indices.tolist(), item_indices.tolist(), strict=True)) == list(
        product(range(50), range(600))
    )


def test_serialized_automaton_is_under_64_bytes_per_word():
    words = np.random.default_rng(0).zipf(1.3, (500, 100)) % 50_000
    assert len(pickle.dumps(SuffixAutomaton(words, window=13))) < 64 * words.size


@pytest.mark.parametrize(
    "automaton_bytes",
    [MAX_AUTOMATON_BYTES.default, 200],
    ids=["one automaton", "several"],
)
def test_find_contamination_matches_brute_force(spark, configure, automaton_bytes):
    configure(MAX_AUTOMATON_BYTES, automaton_bytes)
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, rng.randint(3, 12), 4).upper())
        for item_id in range(12)
    ]
    items += [
        (None, "w9"),
        (20, None),
        (21, "?!"),
        (22, "ñandú, 漢字"),
        items[0],
        (0, "w8 w8"),
    ]
    texts = [
        random_text(rng, rng.randrange(60), rng.choice([4, 10])).replace(
            " ", rng.choice(" _-\n")
        )
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "ÑANDÚ 漢字", "w9", "w9"]
    result_df = find_contamination(
        create_docs_df(spark, texts),
        create_df(spark, ITEMS_SCHEMA, items),
        ContaminationThresholds(window=5),
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert [
        row[1:] for row in values(result_df, *columns)
    ] == brute_force_contamination(texts, items, 5)


def test_drops_documents_by_coverage_and_removes_spans_by_match_length(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [
        f"{'é ' * 247}{item}",
        f"{'é ' * 248}{item.upper()}!",
        item.removesuffix("q12"),
        None,
        f"{'x ' * 600_000}{item}",
    ]
    docs_df = create_docs_df(spark, texts)
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, f"Start: {item} end.")])
    clean_df = decontaminate(docs_df, items_df)
    assert values(clean_df, "*") == [
        (1, f"{'é ' * 248}!"),
        (2, texts[2]),
        (3, None),
        (4, "x " * 600_000),
    ]
    assert [
        row[1]
        for row in values(
            find_contamination(docs_df, items_df), "doc_id", "longest_match"
        )
    ] == [13, 13, 12, 0, 13]
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_clashing_columns(
        create_df(spark, DOCS_SCHEMA, [(None, "a b"), (1, "c"), (1, "c")]),
        "n_hit",
        "contaminated",
    )
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "A, b")])
    assert values(find_contamination(docs_df, items_df), "doc_id", "n_hit") == [
        (None, 2),
        (1, 0),
        (1, 0),
    ]
    assert (
        values(decontaminate(docs_df, items_df), "doc_id", "contaminated")
        == [(1, "mine")] * 2
    )
    assert preserves_clashing_columns(find_contamination(docs_df, items_df))
    assert (
        decontaminate(docs_df, items_df.limit(0)).count() == 3
        and decontaminate(docs_df.limit(0), items_df).count() == 0
    )


def test_benchmark_contamination_report_on_sample_corpus(spark, tiny_tables):
    texts = [row["text"] for row in records(queries.read(spark, tiny_tables), "doc_id")]
    items = values(queries.read(spark, tiny_tables, "benchmark"), "*")
    expected = [
        (
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for num_words, num_matched, ids, is_contaminated in brute_force_contamination(
            texts, items, 13
        )
    ]
    assert [
        row[1:6]
        for row in values(queries.benchmark_contamination(spark, tiny_tables), "*")
    ] == expected


def test_multiple_passes_retain_only_two_intermediate_tables(spark, configure):
    configure(MAX_AUTOMATON_BYTES, 10)
    items_df = create_df(spark, ITEMS_SCHEMA, [(i, f"item{i}") for i in range(5)])
    tables_before = list_intermediate_tables(spark)
    result_df = find_contamination(
        create_df(spark, DOCS_SCHEMA, [(0, "item0 item1 item2 item3 item4 other")]),
        items_df,
    )
    assert (
        values(result_df, "n_hit", "item_ids") == [(5, list("01234"))]
        and len(list_intermediate_tables(spark) - tables_before) == 2
    )
