"""Search vector layout and expressions over array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search vector is a text embedding followed by standardized numeric product features.
TEXT_DIM = 384
FEATURE_DIM = 5
VECTOR_DIM = TEXT_DIM + FEATURE_DIM


def is_finite(vector: Column | str) -> Column:
    """Check that no element is null, NaN or infinite.

    Unlike `forall`, these functions support codegen. NaN sorts above infinity, and
    `array_contains` returns null rather than false for an array that contains a null.
    """
    infinity = F.lit(float("inf")).cast("float")
    return F.array_contains(vector, -infinity).eqNullSafe(False) & (
        F.array_max(vector) < infinity
    )


def is_valid_vector(vector: Column | str, dim: int = VECTOR_DIM) -> Column:
    """Check whether the vector has exactly `dim` elements, all finite."""
    return F.array_size(vector).eqNullSafe(dim) & is_finite(vector)


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check whether any element is nonzero."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def slice_text_embedding(vector: Column | str) -> Column:
    return F.slice(vector, 1, TEXT_DIM)


def slice_features(vector: Column | str) -> Column:
    return F.slice(vector, TEXT_DIM + 1, FEATURE_DIM)


def pad_zero_features(text_embedding: Column | str) -> Column:
    """Zero-pad a text embedding to a full search vector that is neutral on every product feature."""
    return F.concat(text_embedding, F.array_repeat(F.lit(0).cast("float"), FEATURE_DIM))


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
