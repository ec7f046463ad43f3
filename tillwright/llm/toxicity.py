"""k-nearest-neighbor toxicity scoring, with the labelled neighbors returned as evidence for each score.

Texts are TF-IDF vectors over discriminative terms only. With the full vocabulary, neighbors would match on
topic, and a few insults among hundreds of words would be missed. Each text's exact nearest neighbors by cosine
similarity cast a similarity-weighted vote, which Platt scaling converts to a probability.

The model is fitted on a bounded sample and shipped to the executors, so the corpus is scanned but never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import to_list_array, records, iter_text_slices
from tillwright.llm.block_max import BlockMaxIndex
from tillwright.llm.columns import sanitize_utf8, let, expand_struct
from tillwright.llm.sampling import sample_by_hash
from tillwright.llm.terms import Terms
from tillwright.operators.ranking import first_per_group
from tillwright.operators.skew import repartition_small_scan
from tillwright.sources.scratch import materialize

_PREDICTION_SCHEMA = "score double, vote double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
# Terms that occur in fewer examples than this cannot be statistically significant.
_MIN_EXAMPLES = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. `max_examples` (labelled documents), `max_terms` and `max_postings` (index entries) cap its size.

    A term must raise or lower the odds of toxicity by a factor of at least `min_odds_ratio`. A significance test
    alone would admit more and more common words as the training set grows.
    """

    neighbors: int = 15
    min_odds_ratio: float = 4
    max_examples: int = 50_000
    max_terms: int = 20_000
    max_postings: int = 5_000_000


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbors: int
    # The log odds of toxicity are `slope * vote + intercept`.
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each full text's `score` (0 to 1), the uncalibrated `vote`, and its nearest examples as `evidence`.

        Scores depend only on the text, so identical texts get identical scores. Ties between examples are broken by id.
        Texts with no vocabulary terms, including null and empty texts, have no evidence and are scored with a vote of 0.
        """
        return expand_struct(docs, self._verdict(F.lit(None).cast("long")))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return docs.filter(self._verdict(F.lit(None).cast("long"))["score"] < threshold)

    def calibrated(self, examples: DataFrame) -> "ToxicityModel":
        """Return a copy of the model with Platt scaling fitted to the leave-one-out votes of its training examples."""
        vote = F.round(self._verdict(F.col("doc_id"))["vote"], 3).alias("vote")
        histogram = (
            examples.select(vote, "toxic").groupBy("vote", "toxic").count().collect()
        )
        slope, intercept = _fit_platt_scaling(
            *np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        return replace(self, slope=slope, intercept=intercept)

    def _verdict(self, excluded_id: Column) -> Column:
        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(texts: pa.Array, excluded_ids: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._judge(texts[chunk], excluded_ids[chunk].to_pylist())
                    for chunk in iter_text_slices(texts)
                ]
            )

        # Mark the UDF as nondeterministic so that filtering on the score doesn't run the search twice.
        return predict_udf.asNondeterministic()(sanitize_utf8(), excluded_id)

    def _judge(self, texts: pa.Array, excluded_ids: list[int | None]) -> pa.StructArray:
        text_idx, term_ids, counts = Terms(texts).counts(self.vocabulary)
        weights = _normalized_tfidf(text_idx, term_ids, counts, self.idf)
        text_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for i in np.unique(text_idx).tolist():
            term_slice = slice(text_offsets[i], text_offsets[i + 1])
            neighbor_rows, cosines = self.index.nearest(
                term_ids[term_slice], weights[term_slice], self.neighbors + 1
            )
            top_k = np.flatnonzero(self.example_ids[neighbor_rows] != excluded_ids[i])[
                : self.neighbors
            ]
            matches.append(
                (np.full(len(top_k), i), neighbor_rows[top_k], cosines[top_k])
            )
        query_idx, neighbor_rows, cosines = map(
            np.concatenate, zip(*matches, strict=True)
        )

        # Smooth with one non-toxic pseudo-vote of weight 1, so that a few distant neighbors cannot decide the result.
        labels = self.example_labels[neighbor_rows]
        vote_weights = cosines**2
        vote = np.bincount(query_idx, vote_weights * labels, len(texts)) / (
            np.bincount(query_idx, vote_weights, len(texts)) + 1
        )
        evidence = records(
            doc_id=self.example_ids[neighbor_rows], toxic=labels, cosine=cosines
        )
        score = _sigmoid(self.slope * vote + self.intercept)
        return records(
            score=score,
            vote=vote,
            evidence=to_list_array(evidence, query_idx, len(texts)),
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents that appear in `labels`, a table of `doc_id` and `toxic` (0 or 1).

    Training examples are sampled by hash, with exact and near duplicates removed. Document frequencies
    are computed over all of `docs`. Null labels and ids are ignored, and conflicting labels resolve to 1.
    With no training examples, every text scores 0.5.
    """
    texts = repartition_small_scan(
        docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    )
    examples = materialize(
        _sample_training_examples(texts, labels, settings.max_examples)
    )
    vocabulary = _select_discriminative_terms(examples, settings)
    idf = _compute_idf(texts.select("text"), vocabulary)

    postings_df = examples.mapInArrow(
        partial(_build_postings, vocabulary),
        "doc_id long, toxic int, term int, count long",
    )
    postings = postings_df.limit(settings.max_postings + 1).toArrow()
    if postings.num_rows > settings.max_postings:
        raise ValueError(
            "The index would exceed max_postings. Raise it, or lower max_examples or max_terms."
        )
    sorted_postings = postings.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    doc_ids, toxic, term_ids, counts = (
        column.to_numpy() for column in sorted_postings.columns
    )
    example_ids, first_idx, row_idx = np.unique(
        doc_ids, return_index=True, return_inverse=True
    )
    index = BlockMaxIndex(
        row_idx,
        term_ids,
        _normalized_tfidf(row_idx, term_ids, counts, idf),
        len(vocabulary),
    )
    return ToxicityModel(
        vocabulary, idf, index, example_ids, toxic[first_idx], settings.neighbors
    ).calibrated(examples)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled texts, deduplicated by id and then by (shingle MinHash, label)."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sample_hash = F.xxhash64("doc_id")
    candidates = (
        sample_by_hash(valid_labels, sample_hash, 2 * limit)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = candidates.orderBy(sample_hash).limit(limit)
    labelled = first_per_group(
        texts.join(F.broadcast(sample), "doc_id"), ["doc_id"], ["text"]
    )

    def compute_minhash(words: Column) -> Column:
        shingle_hashes = F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        return F.array_min(shingle_hashes)

    with_minhash = labelled.withColumn(
        "kin", let(F.split("text", " "), compute_minhash)
    )
    return first_per_group(with_minhash, ["kin", "toxic"], ["doc_id"]).drop("kin")


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Select terms with a strong effect on the label's odds that pass a likelihood-ratio test (Dunning, 1993)."""
    partial_counts = examples.mapInArrow(
        _count_terms_by_label, "term binary, holders long, toxic long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    candidates = materialize(term_counts.filter(F.col("holders") >= _MIN_EXAMPLES))
    total_examples, total_toxic = (
        F.lit(value or 0)
        for value in examples.agg(F.count("*"), F.sum("toxic")).first()
    )

    def log_likelihood(n_toxic: Column, n_total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / n_total)).otherwise(0.0)
            for count in (n_toxic, n_total - n_toxic)
        )

    def log_odds(n_toxic: Column, n_total: Column) -> Column:
        return F.log((n_toxic + 0.5) / (n_total - n_toxic + 0.5))

    with_term = F.col("toxic"), F.col("holders")
    without_term = total_toxic - F.col("toxic"), total_examples - F.col("holders")
    log_likelihood_ratio = (
        log_likelihood(*with_term)
        + log_likelihood(*without_term)
        - log_likelihood(total_toxic, total_examples)
    )
    # Multiple-testing correction: of n terms unrelated to the label, fewer than one is expected to exceed ln(n).
    significant_terms = candidates.filter(
        log_likelihood_ratio > math.log(candidates.count() + 1)
    )
    strong_terms = significant_terms.filter(
        F.abs(log_odds(*with_term) - log_odds(*without_term))
        >= math.log(settings.min_odds_ratio)
    )
    top_terms = strong_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        settings.max_terms
    )
    return pa.array(
        sorted(bytes(row["term"]) for row in top_terms.collect()), pa.binary()
    )


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            terms = Terms(batch["text"][chunk])
            vocabulary = terms.vocabulary()
            text_idx, term_ids, _ = terms.counts(vocabulary)
            toxic_counts = np.bincount(
                term_ids, batch["toxic"][chunk].to_numpy()[text_idx]
            ).astype(np.int64)
            unique_term_ids, doc_freqs = np.unique(term_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "term": vocabulary.take(unique_term_ids),
                    "holders": doc_freqs,
                    "toxic": toxic_counts[unique_term_ids],
                }
            )


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all texts. Each task emits per-term document frequencies, followed by its row count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for chunk in iter_text_slices(batch["text"]):
                doc_freqs += np.bincount(
                    Terms(batch["text"][chunk]).counts(vocabulary)[1],
                    minlength=len(doc_freqs),
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    totals = np.zeros(len(vocabulary) + 1)
    for term_id, total in (
        texts.mapInArrow(count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .sum("holders")
        .collect()
    ):
        totals[term_id] = total
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _build_postings(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            text_idx, term_ids, counts = Terms(batch["text"][chunk]).counts(vocabulary)
            doc_columns = {
                name: batch[name][chunk].take(text_idx) for name in ("doc_id", "toxic")
            }
            yield pa.record_batch(
                {**doc_columns, "term": term_ids.astype(np.int32), "count": counts}
            )


def _normalized_tfidf(
    text_idx: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[term_ids]
    return weights / np.sqrt(np.bincount(text_idx, weights**2))[text_idx]


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Label smoothing (Platt, 1999) keeps them finite on separable data."""
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + 1e-3 * np.eye(2)
        coefficients += np.clip(
            np.linalg.solve(hessian, features.T @ (counts * (targets - predicted))),
            -2,
            2,
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
