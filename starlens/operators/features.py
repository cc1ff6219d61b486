"""Preprocess and encode raw columns as model features.

Categorical values are compared after lowercasing and trimming. Cardinality is unbounded: each
category seen in training gets its own effect, and categories are never collected on one node.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.labels import normalize_label
from starlens.functions.sql import array_of, literal, quoted
from starlens.operators.distributions import (
    column_frequencies,
    with_cumulative_counts,
    quantile,
)
from starlens.operators.joins import lookup_join
from starlens.operators.melting import melt
from starlens.sources.folders import materialize

# Size of the feature hashing space. With 2,000 categories, fewer than 2% collide.
CATEGORY_HASH_BUCKETS = 2**17
NUM_FOLDS = 5
# Pseudo-count used to smooth each category's mean towards the global mean.
PRIOR_WEIGHT = 2
# Categories with fewer rows than this are encoded out-of-fold to avoid target leakage.
RARE_CATEGORY_THRESHOLD = 100


@dataclass(frozen=True)
class NumericRange:
    """A column's imputation value (``median``) and clipping bounds (``lowest``, ``highest``)."""

    lowest: float = 0.0
    median: float = 0.0
    highest: float = 0.0

    @property
    def spread(self) -> float:
        """Approximate standard deviation, assuming a normal distribution."""
        return (self.highest - self.lowest) / 8


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoder holding the fitted numeric ``ranges`` and categorical column names (``labels``)."""

    ranges: Mapping[str, NumericRange]
    labels: Sequence[str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str],
    ) -> FeatureEncoder:
        """Fit the encoder using exact counts, so that the result is deterministic."""
        return cls(_fit_ranges(train_df, numeric_columns), categorical_columns)

    @property
    def columns(self) -> list[str]:
        """Feature column names, numeric first and then categorical."""
        return [*self.ranges, *self.labels]

    def tame(self, df: DataFrame) -> DataFrame:
        """Impute, clip and standardise numeric columns, and normalise categorical columns."""
        scaled = {
            name: F.expr(
                f"(least(greatest(coalesce(double({quoted(name)}), {literal(stats.median)}),"
                f" {literal(stats.lowest)}), {literal(stats.highest)}) - {literal(stats.median)})"
                f" / {literal(stats.spread or 1.0)}"
            )
            for name, stats in self.ranges.items()
        }
        return df.withColumns(
            scaled | {name: normalize_label(name) for name in self.labels}
        )

    def encode(
        self, df: DataFrame, num_buckets: int = CATEGORY_HASH_BUCKETS
    ) -> DataFrame:
        """Hash numeric values and category indicators to sparse ``features`` for a linear model."""
        hasher = FeatureHasher(
            numFeatures=num_buckets, inputCols=self.columns, outputCol="features"
        )
        return hasher.transform(self.tame(df))


def target_encode(
    df: DataFrame, categorical_columns: Sequence[str], is_train: str, id_column: str
) -> DataFrame:
    """Replace each category with the smoothed mean ``label`` of its training rows, for tree models.

    Training rows in rare categories use the out-of-fold mean. Categories unseen in training use
    the global mean. Null is treated as its own category.
    """
    fold = f"if({is_train}, int(pmod(xxhash64({quoted(id_column)}), {NUM_FOLDS})), {NUM_FOLDS})"
    df = df.withColumns(
        {
            "_fold": F.expr(fold),
            **{name: F.xxhash64(name) for name in categorical_columns},
        }
    )
    global_mean = literal(df.filter(is_train).agg(F.avg("label")).first()[0] or 0.0)

    def smoothed_mean_sql(condition: str) -> str:
        total = f"sum(if({condition}, label, 0)) + {PRIOR_WEIGHT} * {global_mean}"
        return f"({total}) / (count_if({condition}) + {PRIOR_WEIGHT})"

    fold_means = array_of(
        f"if(count(*) < {RARE_CATEGORY_THRESHOLD}, {smoothed_mean_sql(f'_fold <> {n}')}, {smoothed_mean_sql('true')})"
        for n in range(NUM_FOLDS + 1)
    )
    encodings = melt(
        df.filter(is_train), categorical_columns, ["label", "_fold"]
    ).groupBy("slot", "value")
    encodings = materialize(encodings.agg(F.expr(f"{fold_means} AS _means")))
    for slot, name in enumerate(categorical_columns):
        means = encodings.filter(f"slot = {slot}").select(
            F.col("value").alias(name), "_means"
        )
        df = lookup_join(df, means, [name])
        df = df.withColumn(
            name, F.expr(f"coalesce(_means[_fold], {global_mean})")
        ).drop("_means")
    return df.drop("_fold")


def _fit_ranges(
    train_df: DataFrame, numeric_columns: Sequence[str]
) -> dict[str, NumericRange]:
    """Pad the p1-p99 range by half its width on each side, to clip outliers such as 999.99."""
    quantiles = (
        with_cumulative_counts(column_frequencies(train_df, numeric_columns), ["slot"])
        .groupBy("slot")
        .agg(*(quantile(p).cast("double") for p in (0, 0.01, 0.5, 0.99, 1)))
    )
    ranges = dict.fromkeys(numeric_columns, NumericRange())
    for slot, min_value, p1, median, p99, max_value in quantiles.collect():
        margin = (p99 - p1) / 2
        stats = (
            (p1 - margin, median, p99 + margin)
            if margin
            else (min_value, median, max_value)
        )
        ranges[numeric_columns[slot]] = NumericRange(*stats)
    return ranges
