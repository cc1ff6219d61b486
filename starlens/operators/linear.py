"""Linear and logistic regression on DataFrames with a numeric ``label`` and a ``features`` vector.

Each function fits an MLlib model on the full training set and adds predictions to the scoring set.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.sources.folders import one_file_per_task

# L2 regularization on the summed loss. It is negligible on large datasets, but keeps the solution
# unique and finite when features are collinear or perfectly separate the classes.
L2_PENALTY = 1.0
SOLVER_PARAMS = {"standardization": False, "maxIter": 200, "tol": 1e-5}


def predict_regression(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add a least-squares ``prediction``, defaulting to 0 if the training set is empty."""
    train_count, label_stddev = train_df.agg(
        F.count("*"), F.stddev_pop("label")
    ).first()
    if not train_count:
        return scoring_df.withColumn("prediction", F.lit(0.0))
    # MLlib divides the penalty by the standard deviation of the label.
    estimator = LinearRegression(
        regParam=L2_PENALTY * label_stddev / train_count,
        solver="l-bfgs",
        **SOLVER_PARAMS,
    )
    with one_file_per_task(train_df.sparkSession):
        return estimator.fit(train_df).transform(scoring_df)


def predict_class_probabilities(
    train_df: DataFrame, scoring_df: DataFrame, num_classes: int
) -> DataFrame:
    """Add ``chances``, the probabilities indexed by class; uniform if the training set is empty."""
    if not (train_count := train_df.count()):
        return scoring_df.withColumn("chances", F.lit([1 / num_classes] * num_classes))
    annotated_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
    with one_file_per_task(train_df.sparkSession):
        predictions = (
            LogisticRegression(regParam=L2_PENALTY / train_count, **SOLVER_PARAMS)
            .fit(annotated_df)
            .transform(scoring_df)
        )
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability").alias("chances")
    )
