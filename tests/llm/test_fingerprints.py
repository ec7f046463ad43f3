import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import create_df, get_physical_plan, records
from tillwright.llm.fingerprints import (
    DEFAULT_WIDTH,
    diff_fingerprints,
    with_fingerprint,
)


def expected_digests(text: str | None) -> set[int]:
    paragraphs = (line.strip() for line in (text or "").encode().split(b"\n"))
    return {
        int.from_bytes(xxh64_digest(paragraph, 42), signed=True)
        for paragraph in paragraphs
        if paragraph
    }


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"Paragraph {i}." for i in range(start, stop))


def create_versions_df(spark, pairs):
    df = create_df(
        spark,
        "place int, old string, new string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    return with_fingerprint(
        with_fingerprint(df, "old", "old_print"), "new", "new_print"
    )


def test_diff_recovers_exactly_the_changed_paragraphs_for_any_diff_size(spark):
    rng = random.Random(0)
    pairs = [
        (
            make_paragraphs(0, rng.randrange(60)),
            make_paragraphs(rng.randrange(30), rng.randrange(90)),
        )
        for _ in range(60)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [
        ("a\nb\na\n", " b \r\n\na"),
        (make_paragraphs(0, 3_000), make_paragraphs(1_000, 4_500)),
    ]
    diff_df = create_versions_df(spark, pairs).select(
        "place",
        diff_fingerprints("old_print", "new_print", ("old", "new")).alias("found"),
    )
    diffs = [row["found"] for row in records(diff_df, "place")]
    for (old, new), diff in zip(
        ((expected_digests(old), expected_digests(new)) for old, new in pairs),
        diffs,
        strict=True,
    ):
        assert (diff["removed"], diff["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert diff["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert {DEFAULT_WIDTH, 4 * DEFAULT_WIDTH} < {
        diff["width"] for diff in diffs
    } and "Python" not in get_physical_plan(diff_df)


def test_decodes_small_change_to_long_text_from_fingerprints_alone(spark):
    long_text = make_paragraphs(0, 20_000)
    versions_df = create_versions_df(
        spark,
        [
            (long_text, long_text + "\nOne more."),
            (long_text, make_paragraphs(0, 100)),
            ("a", None),
        ],
    )
    versions_df = versions_df.withColumn(
        "new_print", F.when(F.isnotnull("new"), F.col("new_print"))
    )
    small_change, large_change, null_fingerprint = records(
        versions_df.withColumn("found", diff_fingerprints("old_print", "new_print")),
        "place",
    )
    assert (
        small_change["found"]["added"] == list(expected_digests("One more."))
        and len(small_change["old_print"]) < 1_100
    )
    assert large_change["found"] is null_fingerprint["found"] is None


def test_equal_texts_have_equal_fingerprints_with_edge_case_rows_and_column_name_collisions(
    spark,
):
    docs_df = with_clashing_columns(
        create_docs_df(spark, [None, "", " \n", "a\nb", "a\nb", "a\nc"]), "fingerprint"
    )
    result_df = with_fingerprint(
        docs_df.withColumn("doc_id", F.nullif("doc_id", F.lit(0)))
    )
    fingerprints = [row["fingerprint"] for row in result_df.orderBy("doc_id").collect()]
    assert (
        fingerprints[:3] == ["8/0/"] * 3
        and fingerprints[3] == fingerprints[4] != fingerprints[5]
    )
    assert (
        preserves_clashing_columns(result_df)
        and with_fingerprint(docs_df.limit(0)).count() == 0
    )
