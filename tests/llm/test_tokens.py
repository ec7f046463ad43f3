import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import create_df, records, values
from tillwright.llm import queries
from tillwright.llm.tokens import ATTRIBUTION_RULES, count_field_tokens, count_tokens

SECTIONED_DOCS_SCHEMA = (
    f"{DOCS_SCHEMA}, parts array<struct<name: string, start: int, stop: int>>"
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    """Return the path to the default vocabulary in Hugging Face format, used as an independent check on token offsets."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def spans_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_section_counts(
    token_spans: list[tuple[int, int]], sections: list[tuple[int, int]], rule: str
) -> list[float]:
    counts = [0.0] * len(sections)
    for start, stop in token_spans:
        overlaps = [
            max(0, min(stop, section_stop) - max(start, section_start))
            for section_start, section_stop in sections
        ]
        if any(overlaps) and rule == "proportional":
            counts = [
                count + overlap / sum(overlaps)
                for count, overlap in zip(counts, overlaps, strict=True)
            ]
        elif any(overlaps):
            counts[
                overlaps.index(
                    max(overlaps)
                    if rule == "majority"
                    else next(filter(None, overlaps))
                )
            ] += 1
    return counts


@pytest.mark.parametrize(
    ("rule", "from_json"),
    [*((rule, False) for rule in ATTRIBUTION_RULES), ("majority", True)],
)
def test_attribution_matches_brute_force(
    spark, spans_of, tokenizer_file, rule, from_json
):
    rng, rows = random.Random(0), []
    for doc_id in range(60):
        text = "".join(
            rng.choices(
                [
                    " international",
                    " the",
                    "ñ",
                    "🙂",
                    "漢",
                    "\n\n",
                    "<|endoftext|>",
                    "'ll",
                ],
                k=25,
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=20))
        sections = [
            ("part", start, stop)
            for start, stop in zip(boundaries, boundaries[1:], strict=False)
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
    counts_df = count_tokens(
        create_df(spark, SECTIONED_DOCS_SCHEMA, rows),
        F.col("parts"),
        rule,
        tokenizer_file if from_json else None,
    )
    actual_rows = records(counts_df, "doc_id")
    for (_, text, sections), row in zip(rows, actual_rows, strict=True):
        token_counts = [section["tokens"] for section in row["sections"]]
        assert token_counts == pytest.approx(
            brute_force_section_counts(
                spans_of(text), [section[1:] for section in sections], rule
            )
        )
        assert (
            row["n_tokens"]
            == len(spans_of(text))
            == pytest.approx(sum(token_counts) + row["n_unassigned"])
        )
    assert sum(row["n_crossing"] for row in actual_rows) > 100


def test_token_spanning_two_fields_is_counted_once(spark):
    docs_df = create_df(
        spark, "title string, note string, text string", [("inter", None, "national")]
    )
    (row,) = records(
        count_field_tokens(docs_df, ["title", "note", "text"], separator="")
    )
    assert (row["text"], row["n_tokens"], row["n_crossing"]) == ("international", 1, 1)
    actual = [tuple(section.values()) for section in row["sections"]]
    assert actual == [("title", 0, 5, 0), ("note", 5, 5, 0), ("text", 5, 13, 1)]


def test_zero_width_tokens_are_attributed_to_section_of_their_character(spark):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # The hieroglyph is out of vocabulary, so byte fallback encodes it as four tokens.
    docs_df = create_df(spark, "title string, text string", [("ñ", "𓀀")])
    (row,) = records(
        count_field_tokens(
            docs_df, ["title", "text"], separator="", vocabulary=model_path
        )
    )
    assert [section["tokens"] for section in row["sections"]] == [2, 4]

    encode = SentencePieceProcessor(model_file=model_path).encode
    counts_df = count_tokens(
        create_df(spark, DOCS_SCHEMA, enumerate(EDGE_CASE_TEXTS)), vocabulary=model_path
    )
    expected = [
        (doc_id, len(encode(text or "")), 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert values(counts_df, "doc_id", "n_tokens", "n_unassigned") == expected


def test_sections_are_sorted_and_clipped_to_text_without_overlap(spark):
    sections = [
        ("late", 5, 99),
        ("early", -3, 7),
        None,
        ("open", None, 4),
        ("backward", 9, 2),
    ]
    docs_df = create_df(
        spark,
        SECTIONED_DOCS_SCHEMA,
        [(0, "one two three", sections), (1, "one", None), (2, None, sections[:1])],
    )
    first, second, third = records(count_tokens(docs_df, F.col("parts")), "doc_id")
    actual = [tuple(section.values()) for section in first["sections"]]
    assert actual == [("early", 0, 7, 2), ("late", 7, 13, 1), ("backward", 13, 13, 0)]
    assert (second["n_unassigned"], second["sections"], third["n_tokens"]) == (1, [], 0)


def test_handles_edge_case_rows_and_column_name_collisions(spark, spans_of):
    rows = [
        (None, "twice"),
        (None, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, "a line\n" * 30_000]),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCS_SCHEMA, rows), "n_tokens", "sections"
    )
    counts_df = count_tokens(docs_df)
    assert values(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(spans_of(text))) for doc_id, text in rows
    ]
    assert (
        preserves_clashing_columns(counts_df)
        and count_tokens(docs_df.limit(0)).count() == 0
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, spans_of):
    docs_df = spark.range(1).selectExpr(
        "id as doc_id", "cast(x'61ff62' as string) as text"
    )
    assert values(count_tokens(docs_df), "n_tokens") == [(len(spans_of("a\ufffdb")),)]


def test_counts_tokens_in_long_single_character_runs(spark):
    texts = [" " * 1_500_000 + "x", "\n" * 1_500_000, "z" * 1_500_000]
    actual = values(
        count_tokens(create_df(spark, DOCS_SCHEMA, enumerate(texts))),
        "doc_id",
        "n_tokens",
    )
    assert actual == [(0, 1_500_000), (1, 750_000), (2, 750_000)]


def test_token_counts_report_on_sample_corpus(spark, spans_of, tiny_tables):
    for row in records(
        queries.token_counts(spark, tiny_tables).join(
            queries.read(spark, tiny_tables), "doc_id"
        )
    ):
        line_spans = [
            (section["start"], section["stop"]) for section in row["sections"]
        ]
        assert (
            "".join(row["text"][start:stop] for start, stop in line_spans)
            == row["text"]
        )
        assert [
            section["tokens"] for section in row["sections"]
        ] == brute_force_section_counts(spans_of(row["text"]), line_spans, "majority")
