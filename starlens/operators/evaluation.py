"""Model evaluation on held-out data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import exprs, identifier_list, quoted
from starlens.operators.distributions import with_cumulative_counts
from starlens.operators.melting import reindex_by_columns
from starlens.session import get_shuffle_partitions

# Approximate number of rows in each group within which feature values are permuted.
PERMUTATION_GROUP_SIZE = 1000


def compute_auc(df: DataFrame, probability_column: str, label_column: str) -> DataFrame:
    """Return one row with the ROC ``auc``, the probability that a positive outscores a negative.

    Probabilities equal to six decimal places are ties, which count as half.
    """
    label_column = quoted(label_column)
    counts = df.groupBy(
        F.expr(f"int({quoted(probability_column)} * 1e6) AS value")
    ).agg(
        *exprs(
            f"count_if({label_column}) AS positives",
            f"count_if(NOT {label_column}) AS negatives",
        )
    )
    u_statistic = "sum(positives * (running - negatives / 2))"
    return with_cumulative_counts(counts, weight="negatives").selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc",
    )


def permutation_importance(
    test_df: DataFrame, feature_columns: Sequence[str], model: Model, id_column: str
) -> DataFrame:
    """Compute the increase in a regression model's MSE when each ``factor`` is permuted.

    Rows are hashed into groups, and each row takes one feature value at a time from the next row
    in its group (a cyclic shift), so a single shuffle provides the permutation for every column.
    Every row is scored for every feature.
    """
    num_features = len(feature_columns)
    num_groups = 1 + test_df.count() // PERMUTATION_GROUP_SIZE
    window = f"(PARTITION BY pmod(draw, {num_groups}) ORDER BY draw)"
    original_features = F.expr(f"array({identifier_list(feature_columns)}) AS own")
    rows = test_df.select(
        F.xxhash64(id_column).alias("draw"), "label", original_features
    )
    rows = rows.repartition(
        get_shuffle_partitions(test_df.sparkSession),
        F.expr(f"pmod(draw, {num_groups})"),
    )
    rows = rows.selectExpr(
        "*", f"nvl(lead(own) OVER {window}, first(own) OVER {window}) AS borrowed"
    )

    def with_squared_error(df: DataFrame, features_sql: str, alias: str) -> DataFrame:
        predictions = model.transform(
            df.withColumn("features", array_to_vector(F.expr(features_sql)))
        )
        return predictions.selectExpr(
            *df.columns, f"pow(prediction - label, 2) AS {alias}"
        )

    slots = f"explode(sequence(0, {num_features - 1})) AS slot"
    baseline_df = with_squared_error(rows, "own", "error").selectExpr("*", slots)
    permuted_sql = ", ".join(
        f"if(slot = {slot}, borrowed[{slot}], own[{slot}])"
        for slot in range(num_features)
    )
    by_feature = with_squared_error(
        baseline_df, f"array({permuted_sql})", "shuffled_error"
    ).groupBy("slot")
    importances = by_feature.agg(
        F.expr("avg(shuffled_error - error) AS error_increase")
    )
    return reindex_by_columns(importances, feature_columns, "factor")
