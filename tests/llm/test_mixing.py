import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import (
    evaluate_expression,
    create_df,
    get_physical_plan,
    records,
    values,
)
from tillwright.llm import queries
from tillwright.llm.columns import word_count
from tillwright.llm.mixing import mix_sources, plan_mix
from tillwright.session import BROADCAST_ROWS, HOT_KEY_ROWS

SIZED_DOCS_SCHEMA = "doc_id bigint, text string, source string, words bigint"


def expected_capped_targets(sizes: dict, total: float) -> dict:
    """Return each source's target size, cycling through the weights 5, 2, 1 in name order.

    Targets are capped at three epochs, and the excess is redistributed until no source exceeds its cap.
    """
    weights = {
        name: (5, 2, 1)[i % 3]
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: (total - sum(capped.values())) * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.mark.parametrize(
    "limit", [BROADCAST_ROWS.default, 2], ids=["broadcast", "salted"]
)
def test_nested_mixes_are_within_half_a_document_of_targets(spark, configure, limit):
    configure(BROADCAST_ROWS, limit)
    configure(HOT_KEY_ROWS, 1_000)
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", "🙂", "￿", None],
        [300, 1, 30, 20, 2, 40, 9, 9],
        k=20_000,
    )
    docs_df = create_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [
            (doc_id, None, source, rng.randrange(40))
            for doc_id, source in enumerate(sources)
        ],
    )
    budgets = [0.1, 0.5, 1.0]
    plan_df = plan_mix(docs_df, "words", [5, 2, 1], budgets)
    rows, sizes = records(plan_df), Counter()
    for row in rows:
        sizes[row["source"]] += row["words"]
        assert row["copies"] == sorted(row["copies"]) and row["copies"][-1] <= 3

    for i, budget in enumerate(budgets):
        targets, sampled_words = (
            expected_capped_targets(sizes, budget * sizes.total()),
            Counter(),
        )
        for row in rows:
            sampled_words[row["source"]] += row["words"] * row["copies"][i]
        assert {row["source"]: row["targets"][i] for row in rows} == pytest.approx(
            targets
        )
        assert all(
            abs(sampled_words[source] - target) <= 20
            for source, target in targets.items()
        )
    assert "Python" not in get_physical_plan(plan_df) and (
        limit == 2 or "Sort" not in get_physical_plan(plan_df)
    )


def test_mix_with_named_weights_is_independent_of_partitioning(spark):
    docs_df = create_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [(doc_id, "x", "abc"[doc_id % 3], 10) for doc_id in range(300)],
    )
    mix = values(mix_sources(docs_df, "words", {"a": 3, "b": 1}), "source", "doc_id")
    assert Counter(source for source, _ in mix) == {"a": 225, "b": 75} and set(
        Counter(mix).values()
    ) == {1, 2, 3}
    assert (
        values(
            mix_sources(docs_df.repartition(7), "words", {"a": 3, "b": 1}),
            "source",
            "doc_id",
        )
        == mix
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "a\vb\fc\x1cd", "w " * 300_000]
    assert evaluate_expression(spark, word_count("x"), texts) == [
        len((text or "").encode().split()) for text in texts
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, None, 4),
        (1, "x", "a", 2),
        (1, "x", "a", 2),
        (2, "", "empty", None),
        (3, "", "empty", -5),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, SIZED_DOCS_SCHEMA, rows), "copies", "targets", "source_size"
    )
    plan_df = plan_mix(docs_df, "words", [1])
    actual = values(plan_df, "doc_id", "source_size", "copies")
    assert actual == [
        (None, 4, [1]),
        (1, 4, [1]),
        (1, 4, [1]),
        (2, 0, [0]),
        (3, 0, [0]),
    ]
    mixed_df = mix_sources(docs_df, F.col("words"), [1], budget=9)
    assert (
        values(mixed_df, "doc_id", "copies") == [(None, "mine")] * 3 + [(1, "mine")] * 6
    )
    assert (
        preserves_clashing_columns(plan_df)
        and mix_sources(docs_df.limit(0), "words", [1]).count() == 0
    )


def test_source_mix_report_on_sample_corpus(spark, tiny_tables):
    rows_by_source = defaultdict(list)
    texts_df = queries.read(spark, tiny_tables).select("doc_id", "text")
    for row in records(queries.source_mix(spark, tiny_tables).join(texts_df, "doc_id")):
        assert (
            row["size"] == len(row["text"].encode().split())
            and row["taken"] <= 3 * row["size"]
        )
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in expected_capped_targets(sizes, sum(sizes.values())).items():
        rows = rows_by_source[source]
        assert (rows[0]["source_size"], rows[0]["target"]) == pytest.approx(
            (sizes[source], target)
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
