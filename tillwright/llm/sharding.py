"""CRUSH-style shard assignment over a weighted tree of regions, racks and shards (Weil et al., 2006).

At each level, every child gets a score from a hash of the row's key and the child's name, scaled by its weight.
The highest score wins, so each child is selected in proportion to its weight. Scores are independent of siblings,
so when weights change, rows move only into or out of the subtrees that changed, never between the others.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.sql import unique_column_name
from tillwright.llm.columns import let
from tillwright.operators.ranking import number_rows

_TREE_DEPTH = 3
_CHILDREN_TYPE = "array<array<struct<name: string, weight: double, number: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack's or region's weight is the sum over its shards; a shard of weight 0 gets no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard that starts a new region moves rows only to that shard. Adding one to an existing region also
    increases the region's weight, so some of the rows that move there are assigned to its other shards.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: str, tree: Sequence[Shard]) -> Column:
    """Return the shard for each value of column `key`. Null is a valid key, and integer width doesn't affect the result."""

    def select_child(seed: Column, children: Column) -> Column:
        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(seed, child["name"]), 11) + 1
            ) / float(2**53)
            return F.struct(
                (F.log(uniform) / child["weight"]).alias("length"),
                child["number"].alias("number"),
            )

        return F.array_max(F.transform(children, score_child))["number"]

    def traverse_tree(seed: Column) -> Column:
        node = F.lit(0)
        for level in _build_tree_levels(tree):
            node = select_child(
                seed, F.from_json(F.lit(json.dumps(level)), _CHILDREN_TYPE)[node]
            )
        return node

    return let(F.xxhash64(F.col(key).cast("string")), traverse_tree)


def assign_shards(
    docs_df: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a consecutive 0-based index within the shard in hash order.

    Rows with equal keys, including null, share a shard, so `key="text"` colocates duplicates. Every row gets its own
    slot, even duplicate rows. Slots come from a distributed sort, so no task has to hold a whole shard or hot key.
    """
    order_col = unique_column_name(docs_df, "order")
    # Break ties by input partition, so the sort can split rows with the same id across tasks.
    sort_key = F.struct(F.xxhash64("doc_id"), "doc_id", F.spark_partition_id())
    sharded_df = docs_df.withColumns(
        {"shard": shard_for_key(key, tree), order_col: sort_key}
    )
    numbered_df = number_rows(sharded_df, ["shard", order_col], "slot").drop(order_col)

    shard_offsets = dict(numbered_df.groupBy("shard").agg(F.min("slot")).collect())
    shard_offset = F.from_json(F.lit(json.dumps(shard_offsets)), "map<string, long>")[
        F.col("shard").cast("string")
    ]
    return numbered_df.withColumn("slot", F.col("slot") - shard_offset)


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard with each file sorted by slot."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """List each level's nodes, grouped by parent. A node's `number` indexes the next level, or is a leaf's shard number."""
    if len({shard.number for shard in tree}) < len(tree) or any(
        shard.weight < 0 for shard in tree
    ):
        raise ValueError(
            "Shards need numbers of their own, and weights that aren't negative."
        )
    leaves = {
        (shard.region, shard.rack, shard.number): shard.weight
        for shard in tree
        if shard.weight > 0
    }
    if not leaves:
        raise ValueError("At least one shard must have a weight.")

    levels, parents = [], [()]
    for depth in range(1, _TREE_DEPTH + 1):
        weights: dict[tuple, float] = defaultdict(float)
        for path, weight in sorted(leaves.items()):
            weights[path[:depth]] += weight
        children = defaultdict(list)
        for index, (path, weight) in enumerate(weights.items()):
            number = path[-1] if depth == _TREE_DEPTH else index
            children[path[:-1]].append(
                {"name": json.dumps(path), "weight": weight, "number": number}
            )
        levels.append([children[parent] for parent in parents])
        parents = list(weights)
    return levels
