"""End-to-end pipeline tests. The corpus, its "toxic" words and the benchmark item are all synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    preserves_clashing_columns,
    random_text,
    list_intermediate_tables,
    with_clashing_columns,
)
from tests.support import create_df, values
from tillwright.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = " ".join(f"q{i}" for i in range(15))


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> tuple:
    return doc_id, text, None, source, None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the input tables and return their directory. IDs 0-29 are toxic, 30-119 are clean, the rest are edge cases."""
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        make_document(
            n, random_text(rng, 50) + " grob snark" * (n < 30), ("web", "book")[n % 2]
        )
        for n in range(120)
    ]
    rows += [
        make_document(200, rows[40][1].upper()),
        make_document(201, f"{random_text(rng, 20)} {BENCHMARK_ITEM}"),
        make_document(202, f"{random_text(rng, 400)} {BENCHMARK_ITEM}", "a"),
        make_document(203, None),
        make_document(204, ""),
        make_document(None, random_text(rng, 50)),
        rows[41],
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n < 30)) for n in range(120)]
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    docs_df = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    (
        input_ids,
        non_toxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        sharded_ids,
    ) = (Counter(row[0] for row in values(df, "doc_id")) for df in stage_dfs)

    assert sorted(input_ids - non_toxic_ids) == list(range(30))
    assert sorted((non_toxic_ids - deduplicated_ids).elements()) == [41, 200, 204]
    assert list(deduplicated_ids - decontaminated_ids) == [201]
    assert (
        not stage_dfs[3].filter("text like '%q0%' or n_chars != length(text)").count()
    )
    assert (
        mixed_ids.keys() < decontaminated_ids.keys()
        and max(mixed_ids.values()) == 3
        and sharded_ids == mixed_ids
    )
    assert all(
        df.dtypes == docs_df.dtypes for df in stage_dfs[:-1]
    ) and preserves_clashing_columns(stage_dfs[-1])
    assert len(set(values(stage_dfs[-1], "shard", "slot"))) == sharded_ids.total()


def test_run_returns_readable_result_and_retains_two_checkpoints(spark, folder):
    tables_before = list_intermediate_tables(spark)
    assignments = values(corpus_pipeline.run(spark, folder), "shard", "slot")
    assert (
        len(set(assignments)) == len(assignments) > 0
        and len(list_intermediate_tables(spark) - tables_before) == 2
    )


def test_cli_writes_shards_rejects_existing_output_and_cleans_up(
    spark, folder, tmp_path
):
    tables_before = list_intermediate_tables(spark)
    argv = ["--tables", folder, "--output", f"{tmp_path}/shards"]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    assignments = values(spark.read.parquet(f"{tmp_path}/shards"), "shard", "slot")
    assert (
        len(set(assignments)) == len(assignments) > 0
        and list_intermediate_tables(spark) == tables_before
    )


def test_handles_empty_corpus(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
