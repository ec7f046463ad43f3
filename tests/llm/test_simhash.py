import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import evaluate_expression, create_df, records, values
from tillwright.llm import queries
from tillwright.llm.simhash import (
    MAX_BLOCK_FINGERPRINTS,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
    simhash,
)
from tillwright.session import BROADCAST_ROWS, HOT_KEY_ROWS, SUMMARY_ROWS


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_component_ids(num_nodes: int, edges) -> list[int]:
    component_ids = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((component_ids[left], component_ids[right]))
        component_ids = (
            [low if value == high else value for value in component_ids]
            if low != high
            else component_ids
        )
    return component_ids


def brute_force_components(fingerprints: list[int], max_bits: int = 2) -> list[int]:
    pairs = (
        (left, right) for right in range(len(fingerprints)) for left in range(right)
    )
    return connected_component_ids(
        len(fingerprints),
        (
            pair
            for pair in pairs
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_bits
        ),
    )


def test_simhash_is_bitwise_majority_of_shingle_hashes(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "A\vb",
        "a b c d",
        "a a a a a b",
        "É é\x1cx",
        *(random_text(rng, size) for size in (3, 50, 70_000)),
    ]
    assert [
        value % 2**64 for value in evaluate_expression(spark, simhash("x"), texts)
    ] == list(map(plain_simhash, texts))


@pytest.mark.parametrize(
    ("max_bits", "block"), [(2, 4096), (2, 3), (0, 4096), (1, 3), (3, 5)]
)
def test_edges_produce_same_components_as_brute_force(
    spark, configure, max_bits, block
):
    configure(MAX_BLOCK_FINGERPRINTS, block)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(max_bits)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = values(
        build_fingerprint_edges(
            create_df(spark, "fingerprint bigint", zip(signed)), max_bits
        ),
        "*",
    )
    assert connected_component_ids(
        len(fingerprints), (map(signed.index, edge) for edge in edges)
    ) == brute_force_components(fingerprints, max_bits)


def test_deduplicates_skewed_input_with_one_third_exact_duplicates(spark, configure):
    for limit in (BROADCAST_ROWS, HOT_KEY_ROWS, SUMMARY_ROWS):
        configure(limit, 10)
    rng = random.Random(4)
    base_text = random_text(rng, 400)
    texts = [
        rng.choice(
            [base_text, f"{base_text} {random_text(rng, 5)}", random_text(rng, 20)]
        )
        for _ in range(150)
    ]
    expected_ids = brute_force_components(list(map(plain_simhash, texts)))
    docs_df = create_df(spark, DOCS_SCHEMA, enumerate(texts))
    assert values(drop_near_duplicates(docs_df), "*") == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(expected_ids))
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (5, "other"),
        (None, "alone"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCS_SCHEMA, rows), "fingerprint", "component_id"
    )
    groups = values(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (5, "A  b"),
        (5, "other"),
        (8, None),
    ]
    assert deduplicated_df.columns == docs_df.columns and preserves_clashing_columns(
        deduplicated_df
    )
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_near_duplicates_report_on_sample_corpus(spark, tiny_tables):
    rows = records(queries.read(spark, tiny_tables), "doc_id")
    fingerprints = [plain_simhash(row["text"]) for row in rows]
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", rows[root_index]["doc_id"])
        for row, fingerprint, root_index in zip(
            rows, fingerprints, brute_force_components(fingerprints), strict=True
        )
    ]
    assert values(queries.near_duplicates(spark, tiny_tables), "*") == expected
