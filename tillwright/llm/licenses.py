"""Detect license notices with a trained paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression over binary unigram and bigram features. It learns each
license family from augmented copies of its templates, and the `unknown` class from the corpus itself.
Each line is treated as a paragraph. The model is small enough to ship to executors, so the corpus is never shuffled.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import (
    to_list_array,
    records,
    is_run_start,
    split_words,
    iter_text_slices,
    lookup_word_ids,
)
from tillwright.llm.columns import empty_if_null, expand_struct
from tillwright.llm.license_templates import (
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    standard_templates,
)
from tillwright.llm.sampling import sample_by_hash

UNKNOWN = "unknown"

_SCAN_SCHEMA = (
    "n_paragraphs long,"
    " findings array<struct<line: int, family: string, probability: double, similarity: double, confirmed: boolean>>"
)
_VARIANTS_PER_FAMILY = 240
_MAX_SAMPLED_CHARACTERS = 2_000
# Minimum number of bigrams that counts as a chunk of a longer template, such as one line of a wrapped header.
_BIGRAMS_PER_CHUNK = 8


class _NgramFeatures(NamedTuple):
    """Sparse features: distinct (paragraph, n-gram) pairs sorted by paragraph, plus each paragraph's word count."""

    paragraph: np.ndarray
    gram: np.ndarray
    words: np.ndarray


class _TemplateIndex:
    """Index of the templates' unigrams and bigrams (the model's features) and of the bigrams in each template."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        texts = pa.array(
            [
                text
                for family_templates in templates.values()
                for text in family_templates
            ],
            pa.string(),
        )
        words = split_words(texts)
        self.vocabulary = words.values.unique()
        self.pairs = np.unique(
            self._pair_codes(
                lookup_word_ids(words.values, self.vocabulary), words.text
            )[1]
        )
        self.grams = len(self.vocabulary) + len(self.pairs)
        self.family = np.repeat(
            np.arange(1, len(templates) + 1),
            [len(family_templates) for family_templates in templates.values()],
        )

        template_features = self.features(texts)
        self.holds = np.zeros((self.grams, len(texts)), bool)
        self.holds[template_features.gram, template_features.paragraph] = (
            template_features.gram >= len(self.vocabulary)
        )
        self.sizes = np.maximum(self.holds.sum(axis=0), 1)

    def features(self, paragraphs: pa.Array) -> _NgramFeatures:
        words = split_words(paragraphs)
        word_ids = lookup_word_ids(words.values, self.vocabulary)
        bigram_paragraph_idx, bigram_codes = self._pair_codes(word_ids, words.text)
        is_known_bigram = np.isin(bigram_codes, self.pairs)
        paragraph_idx = np.append(
            words.text[word_ids >= 0], bigram_paragraph_idx[is_known_bigram]
        )
        ngram_ids = np.append(
            word_ids[word_ids >= 0],
            len(self.vocabulary)
            + np.searchsorted(self.pairs, bigram_codes[is_known_bigram]),
        )
        sorted_keys = np.sort(paragraph_idx * self.grams + ngram_ids)
        word_counts = np.bincount(words.text, minlength=len(paragraphs))
        return _NgramFeatures(
            *np.divmod(sorted_keys[is_run_start(sorted_keys)], self.grams), word_counts
        )

    def similarities(self, features: _NgramFeatures, paragraph_idx: int) -> np.ndarray:
        """Return the fraction of each template's bigrams that occur in the paragraph.

        If the paragraph is shorter than the template, its own bigram count (at least `_BIGRAMS_PER_CHUNK`)
        caps the denominator, so that a chunk of a long template can still match.
        """
        paragraph_slice = slice(
            *np.searchsorted(features.paragraph, [paragraph_idx, paragraph_idx + 1])
        )
        overlap = self.holds[features.gram[paragraph_slice]].sum(axis=0)
        return overlap / np.minimum(
            self.sizes, max(features.words[paragraph_idx] - 1, _BIGRAMS_PER_CHUNK)
        )

    def _pair_codes(
        self, word_ids: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (text_idx[:-1] == text_idx[1:])
        )
        return (
            text_idx[starts],
            word_ids[starts].astype(np.int64) * len(self.vocabulary)
            + word_ids[starts + 1],
        )


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier.

    `classes` lists `unknown` followed by the license families. `weights` has a row per n-gram and a column per class.
    """

    classes: Sequence[str]
    templates: _TemplateIndex
    weights: np.ndarray
    bias: np.ndarray

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_similarity: float = 0.7
    ) -> DataFrame:
        """Classify every paragraph in each document's full text.

        Adds the following columns:

        - `n_paragraphs`: the number of lines with at least one word.
        - `findings`: one entry per line (zero-indexed) classified as a license family with at least
          `min_probability`. It is `confirmed` if its similarity to a template of that family reaches `min_similarity`.
        - `licenses`: the distinct confirmed families, sorted.
        - `license`: the most probable confirmed family, or `unknown` if there is none. Ties go to the earliest line.

        Null and empty texts have no findings. Rows are processed independently.
        """

        @F.arrow_udf(_SCAN_SCHEMA)
        def classify(texts: pa.Array) -> pa.Array:
            results = [
                self._findings(texts[batch_slice], min_probability, min_similarity)
                for batch_slice in iter_text_slices(texts)
            ]
            return pa.concat_arrays(results)

        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        ranked = F.transform(
            confirmed,
            lambda finding: F.struct(
                -finding["probability"], finding["line"], finding.alias("found")
            ),
        )
        summary_columns = {
            "licenses": F.sort_array(F.array_distinct(confirmed["family"])),
            "license": F.coalesce(
                F.array_min(ranked)["found"]["family"], F.lit(UNKNOWN)
            ),
        }
        # Mark the UDF as nondeterministic so that filtering on the findings doesn't evaluate it twice.
        return expand_struct(
            docs, classify.asNondeterministic()(empty_if_null())
        ).withColumns(summary_columns)

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return class probabilities for a small local batch: a row per paragraph, with columns in `classes` order."""
        return _softmax(
            _compute_logits(
                self.templates.features(pa.array(paragraphs, pa.string())),
                self.weights,
                self.bias,
            )
        )

    def _findings(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> pa.StructArray:
        lines = pc.split_pattern(texts, "\n")
        text_idx = pc.list_parent_indices(lines).to_numpy()
        features = self.templates.features(lines.flatten())
        probabilities = _softmax(_compute_logits(features, self.weights, self.bias))
        predicted_class = probabilities.argmax(axis=1)
        probability = probabilities.max(axis=1).astype(float)

        candidate_lines = np.flatnonzero(
            (predicted_class > 0) & (probability >= min_probability)
        )
        similarity = np.array(
            [
                self.templates.similarities(features, line)[
                    self.templates.family == predicted_class[line]
                ].max()
                for line in candidate_lines
            ]
        )
        findings = records(
            line=(
                candidate_lines - lines.offsets.to_numpy()[text_idx[candidate_lines]]
            ).astype(np.int32),
            family=pa.array(self.classes).take(predicted_class[candidate_lines]),
            probability=probability[candidate_lines],
            similarity=similarity,
            confirmed=similarity >= min_similarity,
        )
        paragraph_counts = np.bincount(
            text_idx[features.words > 0], minlength=len(texts)
        )
        return records(
            n_paragraphs=paragraph_counts,
            findings=to_list_array(findings, text_idx[candidate_lines], len(texts)),
        )


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 2_000,
    seed: int = 0,
) -> LicenseModel:
    """Train a license classifier on `templates`, keyed by family and defaulting to the standard templates.

    Negative examples come from a hash-based sample of at most `max_paragraphs` corpus paragraphs, each up to
    2,000 characters long, excluding any that resemble a template. A quarter of all examples is held out to
    calibrate the probabilities.
    """
    templates = standard_templates() if templates is None else templates
    template_index = _TemplateIndex(templates)
    rng = random.Random(seed)
    sampled = _sample_paragraphs(docs, max_paragraphs, seed)
    sampled_features = template_index.features(pa.array(sampled, pa.string()))
    negatives = [
        text
        for i, text in enumerate(sampled)
        if template_index.similarities(sampled_features, i).max() <= 0.5
    ]

    examples = list(
        _generate_training_examples(templates, [*negatives, *HARD_NEGATIVES], rng)
    )
    rng.shuffle(examples)
    texts = pa.array([text for text, _ in examples])
    labels = np.array([label for _, label in examples])
    holdout_size = len(examples) // 4
    weights, bias = _fit_logistic_regression(
        template_index.features(texts[holdout_size:]),
        labels[holdout_size:],
        template_index.grams,
        len(templates) + 1,
    )
    scale, shift = _fit_calibration(
        _compute_logits(template_index.features(texts[:holdout_size]), weights, bias),
        labels[:holdout_size],
    )
    return LicenseModel(
        [UNKNOWN, *templates], template_index, scale * weights, scale * bias + shift
    )


def _sample_paragraphs(docs: DataFrame, limit: int, seed: int) -> list[str]:
    sampled_df = sample_by_hash(docs, F.xxhash64("doc_id", "text", F.lit(seed)), limit)
    lines_df = sampled_df.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    eligible_df = lines_df.filter(F.length("line").between(1, _MAX_SAMPLED_CHARACTERS))
    ordered_df = eligible_df.select(
        F.xxhash64("doc_id", "number", F.lit(seed)).alias("draw"), "line"
    ).orderBy("draw", "line")
    return sorted({row["line"] for row in ordered_df.take(limit)})


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]], negatives: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield (paragraph, label) pairs, augmenting templates to simulate line wrapping, rewording and surrounding text."""
    filler_words = " ".join(negatives).split()

    def sample_filler(max_words: int) -> list[str]:
        start = rng.randrange(len(filler_words))
        return filler_words[start : start + rng.randint(1, max_words)]

    def augment(template: str) -> str:
        words = template.split()
        if len(words) > 2 * _BIGRAMS_PER_CHUNK and rng.random() < 0.8:
            start = max(
                0,
                rng.randrange(
                    -_BIGRAMS_PER_CHUNK // 2, len(words) - _BIGRAMS_PER_CHUNK
                ),
            )
            words = words[
                start : start
                + rng.randint(_BIGRAMS_PER_CHUNK + 1, 2 * _BIGRAMS_PER_CHUNK)
            ]
        if len(words) > 3 and rng.random() < 0.3:
            words[rng.randrange(len(words) // 2)] = sample_filler(1)[0]
        prefix, suffix = (
            sample_filler(30) if rng.random() < 0.3 else [] for _ in range(2)
        )
        return " ".join(prefix + words + suffix)

    for label, family_templates in enumerate(templates.values(), 1):
        for template in family_templates:
            # Longer templates need more variants so that every chunk appears in the training data.
            num_variants = _VARIANTS_PER_FAMILY // len(family_templates) + 4 * max(
                len(template.split()) - _BIGRAMS_PER_CHUNK, 1
            )
            yield from ((augment(template), label) for _ in range(num_variants))
    yield from ((text, 0) for text in negatives)
    for _ in range(_VARIANTS_PER_FAMILY):
        fake_license_name = f"the {' '.join(sample_filler(2))} {rng.choice(['License', 'Public License', 'License, Version 2.0'])}"
        yield augment(rng.choice(NOTICE_TEMPLATES).format(fake_license_name)), 0
        yield augment(rng.choice(HARD_NEGATIVES)), 0
        yield " ".join(sample_filler(4)), 0


def _fit_logistic_regression(
    features: _NgramFeatures, labels: np.ndarray, num_features: int, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias by minimizing L2-regularized cross-entropy with full-batch AdaGrad."""
    ngram_order = np.argsort(features.gram, kind="stable")
    ngram_ids = features.gram[ngram_order]
    paragraph_idx = features.paragraph[ngram_order]
    # The bias is the last row.
    params = np.zeros((num_features + 1, num_classes), np.float32)
    squared_gradient_sum = np.ones((num_features + 1, num_classes), np.float32)
    for _ in range(80):
        errors = _softmax(_compute_logits(features, params[:-1], params[-1]))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.vstack(
            [
                _sum_by_group(errors[paragraph_idx], ngram_ids, num_features)
                + 0.1 * params[:-1],
                errors.sum(axis=0),
            ]
        )
        squared_gradient_sum += gradient**2
        params -= gradient / np.sqrt(squared_gradient_sum)
    return params[:-1], params[-1]


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid search for the logit scale and `unknown` logit shift that minimize log loss on the held-out labels."""
    unknown_one_hot = np.eye(logits.shape[1], dtype=np.float32)[0]

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        return -np.log(
            _softmax(params[0] * logits + params[1])[np.arange(len(labels)), labels]
            + 1e-12
        ).sum()

    scales = np.geomspace(0.25, 4, 17).tolist()
    shifts = np.linspace(-4, 4, 17).tolist()
    return min(
        ((scale, shift * unknown_one_hot) for scale in scales for shift in shifts),
        key=log_loss,
    )


def _compute_logits(
    features: _NgramFeatures, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    return (
        _sum_by_group(weights[features.gram], features.paragraph, len(features.words))
        + bias
    )


def _sum_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows in each group. The rows must be sorted by group ID."""
    starts = np.flatnonzero(is_run_start(group_ids))
    sums = np.zeros((num_groups, rows.shape[1]), np.float32)
    sums[group_ids[starts]] = np.add.reduceat(rows, starts)
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
