"""Text embedding and product search vector construction."""

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.vectors import TEXT_DIM, VECTOR_DIM, is_valid_vector
from tillwright.operators.matrices import to_list_array, normalize_rows
from tillwright.operators.scaling import FEATURES

# Context window of the sentence embedding models the index is designed for.
MAX_TOKENS = 128

_WORD_PATTERN = r"[^\W_]+"
# Embeddings are much larger than their texts, so each batch is encoded and emitted in chunks of about this size.
_TEXT_BATCH_SIZE = 512

Model = Callable[[list[str]], np.ndarray]


def load_hashing_model(max_tokens: int) -> Model:
    """Return a model that needs no weights and embeds text as the sum of fixed pseudo-random token vectors.

    This is random indexing (Kanerva et al., 2000). Texts that share words get similar embeddings,
    regardless of case and accents.
    """
    word_regex = re.compile(_WORD_PATTERN)

    @lru_cache(maxsize=20_000)
    def hash_token(token: str) -> bytes:
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFKD", token)
            if not unicodedata.combining(char)
        )
        return hashlib.shake_128(unaccented.encode()).digest(TEXT_DIM)

    def encode(texts: list[str]) -> np.ndarray:
        vectors = np.empty((len(texts), TEXT_DIM))
        for row, text in enumerate(texts):
            tokens = word_regex.findall(text.lower())[:max_tokens]
            token_vectors = np.frombuffer(
                b"".join(map(hash_token, tokens)), np.uint8
            ).reshape(-1, TEXT_DIM)
            vectors[row] = token_vectors.sum(axis=0, dtype=np.int32) - 127.5 * len(
                tokens
            )
        return vectors

    return encode


@dataclass(frozen=True)
class TextEncoder:
    """Encodes text as embeddings using a pluggable model.

    `load(max_tokens)` runs once per task and returns a function that maps a list of at most
    `batch_size` texts to one 384-dimensional vector each. `max_tokens` is the model's context window.
    `label` distinguishes models that share a loader function.
    """

    load: Callable[[int], Model] = load_hashing_model
    batch_size: int = 32
    max_tokens: int = MAX_TOKENS
    label: str | None = None

    @property
    def name(self) -> str:
        """Identifier recorded in stores built with this encoder."""
        return f"{self.label or getattr(self.load, '__name__', type(self.load).__name__)}/{self.max_tokens}"

    @property
    def knows_meaning(self) -> bool:
        """Whether the model is semantic, so it can meaningfully embed words that are not in the catalog."""
        return self.load is not load_hashing_model

    def encode(self, text: Column | str, whole: bool = False) -> Column:
        """Embed the text as a unit vector, or zeros if the model returns zeros. Null is treated as an empty string.

        The model reads a single context window. With `whole`, longer texts are embedded as the sum of all windows.
        """
        load = self.load
        batch_size = self.batch_size
        max_tokens = self.max_tokens
        window_regex = re.compile(rf"(?:{_WORD_PATTERN}+[\W_]*+){{1,{max_tokens}}}")
        step = batch_size * max(1, _TEXT_BATCH_SIZE // batch_size)

        @F.arrow_udf("array<float>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load(max_tokens)
            for chunk in (
                batch.slice(start, step)
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                windows = [
                    (window_regex.findall(text) if whole else None) or [text]
                    for text in chunk.to_pylist()
                ]
                texts = list(chain.from_iterable(windows))
                starts = range(0, len(texts), batch_size)
                vectors = np.concatenate(
                    [model(texts[start : start + batch_size]) for start in starts]
                )
                if (
                    vectors.shape != (len(texts), TEXT_DIM)
                    or not np.isfinite(vectors).all()
                ):
                    raise ValueError(
                        f"The encoder must return {TEXT_DIM} finite values per text."
                    )
                if len(texts) > len(windows):
                    vectors = np.add.reduceat(
                        vectors, np.cumsum([0, *map(len, windows[:-1])])
                    )
                yield to_list_array(normalize_rows(vectors).astype(np.float32))

        return encode_texts(F.coalesce(text, F.lit("")))


DEFAULT_ENCODER = TextEncoder()


def with_search_vector(
    standardized: DataFrame, encoder: TextEncoder = DEFAULT_ENCODER
) -> DataFrame:
    """Add `vector`: the description embedding followed by the five standardized features, without renormalizing."""
    features = F.array(*FEATURES.values()).cast("array<float>")
    vectorized = standardized.withColumn(
        "vector", F.concat(encoder.encode("description"), features)
    )
    error = F.raise_error(f"Every search vector needs {VECTOR_DIM} finite values.")
    return vectorized.withColumn(
        "vector", F.when(is_valid_vector("vector"), F.col("vector")).otherwise(error)
    )
