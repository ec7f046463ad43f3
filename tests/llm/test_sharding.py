import zlib
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import create_df, records, values
from tillwright.llm import queries
from tillwright.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)


def count_shard_moves(spark, old_tree: list[Shard], new_tree: list[Shard]) -> Counter:
    assigned_df = spark.range(24_000).select(
        shard_for_key("id", old_tree).alias("old"),
        shard_for_key("id", new_tree).alias("new"),
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in assigned_df.filter("old != new")
            .groupBy("old", "new")
            .count()
            .collect()
        }
    )


def has_contiguous_slots(rows: list[tuple[int, int]]) -> bool:
    sizes = Counter(shard for shard, _ in rows)
    return sorted(rows) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_rows_are_distributed_by_weight_regardless_of_shard_order(spark):
    tree = [
        Shard(0, "north", "a", 1),
        Shard(1, "north", "a", 3),
        Shard(7, "north", "b", 2),
        Shard(3, "south", "a", 4),
    ]
    tree.append(Shard(4, "west", "a", 0))
    counts = dict(
        spark.range(50_000).groupBy(shard_for_key("id", tree)).count().collect()
    )
    assert counts == pytest.approx(
        {0: 5_000, 1: 15_000, 7: 10_000, 3: 20_000}, rel=0.05
    )
    assert not count_shard_moves(spark, tree, tree[::-1])


def test_adding_shard_in_new_region_only_moves_rows_to_that_shard(spark):
    moves = count_shard_moves(spark, build_uniform_tree(24), build_uniform_tree(25))
    assert {new for _, new in moves} == {24} and moves.total() == pytest.approx(
        24_000 / 25, rel=0.15
    )


def test_rows_only_move_into_subtrees_that_gained_weight(spark):
    tree = build_uniform_tree(24)
    paths = [(shard.region, shard.rack, shard.number) for shard in tree]
    moves = count_shard_moves(
        spark,
        tree,
        [replace(shard, weight=3) if shard.number == 13 else shard for shard in tree],
    )
    for old, new in moves:
        divergence_level = next(
            level for level in range(3) if paths[old][level] != paths[new][level]
        )
        assert paths[new][: divergence_level + 1] == paths[13][: divergence_level + 1]
    assert moves


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 2_000_000]),
        *[(None, "copy")] * 40,
        *[(77, "copy")] * 40,
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCS_SCHEMA, rows), "shard", "slot"
    )
    assigned_df = assign_shards(docs_df, build_uniform_tree(5), key="text")
    assert len(
        set(values(assigned_df.filter("text = 'copy'"), "shard"))
    ) == 1 and preserves_clashing_columns(assigned_df)
    write_shards(assigned_df, f"{tmp_path}/shards")
    written_rows = values(spark.read.parquet(f"{tmp_path}/shards"), "shard", "slot")
    assert len(written_rows) == len(rows) and has_contiguous_slots(written_rows)
    assert assign_shards(docs_df.limit(0), build_uniform_tree(5)).count() == 0
    with pytest.raises(ValueError, match="weight"):
        assign_shards(docs_df, [])


def test_shard_assignment_report_on_sample_corpus(spark, small_tables):
    rows = records(
        queries.shard_assignment(spark, small_tables).join(
            queries.read(spark, small_tables), "doc_id"
        )
    )
    for row in rows:
        assert (row["size"], row["text_crc32"]) == (
            len(row["text"].encode()) + 8,
            zlib.crc32(row["text"].encode()),
        )
        assert row["grown_shard"] in (row["shard"], 24)
    assert {row["shard"] for row in rows} == set(range(24))
    assert has_contiguous_slots([(row["shard"], row["slot"]) for row in rows])
