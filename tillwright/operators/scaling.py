"""Standardization of the numeric product features appended to each search vector."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numbers import zero_if_null

# Maps each feature to its standardized (z-score) column, in vector order.
FEATURES = {
    "list_price": "price_z",
    "margin_pct": "margin_z",
    "stock": "stock_z",
    "units_sold": "units_z",
    "priority_score": "priority_z",
}
SCALER_SCHEMA = (
    "feature string, position int, row_count bigint, mean double, scale double"
)


def fit_scaler(products: DataFrame) -> DataFrame:
    """Compute each feature's mean and population standard deviation. Nulls and missing columns count as 0.

    A constant feature gets scale 1. MLlib's StandardScaler isn't used because it uses the sample standard deviation.
    """

    def compute_stats(position: int, feature: str) -> Column:
        # Compare min and max, since merging partial aggregates can give a constant column a tiny nonzero stddev.
        has_variance = F.min(feature) < F.max(feature)
        return F.struct(
            F.lit(feature).alias("feature"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.when(has_variance, F.avg(feature))
            .otherwise(zero_if_null(F.min(feature)))
            .alias("mean"),
            F.coalesce(
                F.when(has_variance, F.nullifzero(F.stddev_pop(feature))), F.lit(1.0)
            ).alias("scale"),
        )

    feature_values = products.select(
        *(_feature_value(products, feature).alias(feature) for feature in FEATURES)
    )
    stats = F.array(
        *(
            compute_stats(position, feature)
            for position, feature in enumerate(FEATURES, start=1)
        )
    )
    return feature_values.agg(stats.alias("fits")).select(F.inline("fits"))


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler holding the mean and scale of each feature."""

    fits: dict[str, tuple[float, float]]

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> "Scaler":
        """Build a scaler by collecting the five rows returned by `fit_scaler`."""
        return cls(
            {row["feature"]: (row["mean"], row["scale"]) for row in stats_df.collect()}
        )

    def standardize(self, products: DataFrame) -> DataFrame:
        """Add the five standardized columns. Each row is transformed independently."""
        return products.withColumns(
            {
                column: (_feature_value(products, feature) - self.fits[feature][0])
                / self.fits[feature][1]
                for feature, column in FEATURES.items()
            }
        )


def _feature_value(products: DataFrame, feature: str) -> Column:
    if feature not in products.columns:
        return F.lit(0.0)
    return F.nanvl(zero_if_null(F.col(feature).cast("double")), F.lit(0.0))
