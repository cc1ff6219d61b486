from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlens.operators.sampling import rake, stratified_sample
from starlens.plans.charts import scatter_sample
from starlens.plans.factors import WEIGHTING_MARGINS, complete_row_weights
from starlens.schema import ATTRIBUTES
from tests.support import compute_expected_result, read_records, rows


def rake_rows(levels: pd.DataFrame, in_sample: pd.Series, iterations: int) -> dict:
    """Compute reference weights using row-level iterative proportional fitting."""
    weights = pd.Series(1.0, levels.index[in_sample])
    for margin in [*levels.columns] * iterations:
        sample_levels = levels[margin][in_sample]
        targets = levels[margin].value_counts()[sample_levels.unique()]
        weights *= sample_levels.map(
            targets * len(levels) / targets.sum() / weights.groupby(sample_levels).sum()
        )
    return weights.to_dict()


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_weights_match_row_level_raking(spark, request, data):
    data_dir = request.getfixturevalue(data)
    students = pd.DataFrame(read_records(data_dir, "student_staging")).set_index(
        "student_id"
    )
    levels = students[[*WEIGHTING_MARGINS]].map(
        lambda text: repr(text and text.lower().strip(" "))
    )
    expected = rake_rows(levels, students[[*ATTRIBUTES]].notna().all(axis=1), 20)
    actual = dict(complete_row_weights(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=1e-9)
    assert sum(actual.values()) == pytest.approx(len(students))


@pytest.mark.parametrize("max_inline", [0, 100])
def test_both_raking_methods_ignore_levels_missing_from_sample(spark, max_inline):
    df = spark.range(300).selectExpr(
        "id",
        "id % 7 AS a",
        "nullif(id % 4, 0) AS b",
        "id % 7 > 0 AND id % 4 < 3 AND id % 11 > 2 AS c",
    )
    pdf = df.toPandas().fillna(-1)
    actual = rake(df, F.col("c"), ["a", "b"], 2, max_inline).select("id", "weight")
    assert dict(actual.collect()) == pytest.approx(rake_rows(pdf[["a", "b"]], pdf.c, 2))


@pytest.mark.parametrize("size", [0, 5])
def test_raking_empty_sample_returns_no_weights(spark, size):
    df = spark.range(size).selectExpr("id AS a", "id AS b")
    assert rake(df, F.lit(False), ["a", "b"], 2).isEmpty()


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_samples_up_to_twenty_students_per_school_weighted_to_school_size(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    students = {
        row["student_id"]: row
        for row in compute_expected_result("complete_students", data_dir).to_pylist()
    }
    sizes = Counter(student["school"] for student in students.values())
    sample = [row.asDict() for row in scatter_sample(spark, data_dir).collect()]
    assert Counter(row["school"] for row in sample) == {
        s: min(n, 20) for s, n in sizes.items()
    }
    assert len({row["student_id"] for row in sample}) == len(sample)
    for row in sample:
        assert row.pop("weight") == pytest.approx(max(1, sizes[row["school"]] / 20))
        assert row.items() <= students[row["student_id"]].items()


def test_sample_depends_on_seed_but_not_partitioning(spark):
    population = spark.range(20_000).selectExpr("id", "id DIV 100 AS school")

    def draw_sample(df, seed):
        return rows(stratified_sample(df, ["school"], "id", 10, seed).select("id"))

    sample = draw_sample(population, 1)
    assert (
        sample
        == draw_sample(population.repartition(7), 1)
        != draw_sample(population, 2)
    )
    decile_counts = Counter(key % 100 // 10 for (key,) in sample)
    assert all(
        decile_counts[decile] == pytest.approx(200, abs=60) for decile in range(10)
    )
