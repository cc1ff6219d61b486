import re

import pytest
from pyspark.sql import functions as F

from starlens.operators import frames, joins
from starlens.operators.joins import (
    anti_join,
    lookup_join,
    bloom_lookup_join,
    hot_keys,
    merge_on_keys,
)
from tests.support import get_physical_plan, rows, stages_run


@pytest.fixture
def unmerged_partitions(spark):
    """Disable adaptive query execution so it does not mask the shuffle's row distribution."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(frame, either_size, how, nulls_match):
    keys = (
        [(1, "a")] * 20
        + [(None, "a")] * 9
        + [(1, None), (2, "b"), (3, "c"), (None, None)]
    )
    left = frame("n int, t string", keys)
    lookup = frame(
        "n bigint, t string, v int",
        [(1, "a", 1), (None, "a", 2), (2, "b", 3), (9, "z", 4)],
    )
    eq_op = "<=>" if nulls_match else "="
    expected = left.alias("l").join(
        lookup.alias("s"), F.expr(f"l.n {eq_op} s.n AND l.t {eq_op} s.t"), how
    )
    added_cols = ["v"] if "v" in expected.columns else []
    actual = lookup_join(left, lookup, ["n", "t"], how, nulls_match)
    assert sorted(actual.columns) == ["n", "t", *added_cols]
    assert rows(actual.select("n", "t", *added_cols)) == rows(
        expected.select("l.n", "l.t", *added_cols)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_join_with_saturated_filter_matches_native_join(
    frame, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", 1)
    left = frame(
        "k int, own int", [(k, 0) for k in [None, None, *[4] * 9, *range(600)]]
    )
    lookup = frame("k bigint, v int", [(k, 1) for k in [None, *range(0, 600, 4)]])
    nulls_match = how in ("left", "left_semi")
    expected = left.join(
        lookup, left.k.eqNullSafe(lookup.k) if nulls_match else left.k == lookup.k, how
    )
    added_cols = ["v"] if "v" in expected.columns else []
    actual = bloom_lookup_join(left, lookup, ["k"], how, nulls_match)
    assert sorted(actual.columns) == ["k", "own", *added_cols]
    assert rows(actual.select("k", "own", *added_cols)) == rows(
        expected.select(left.k, "own", *added_cols)
    )


def test_bloom_join_avoids_shuffling_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    with stages_run(spark) as stages:
        assert (
            bloom_lookup_join(spark.range(50_000), spark.range(1000), ["id"]).count()
            == 50_000
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5000


def test_only_small_lookup_tables_are_broadcast(spark):
    left = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(left, spark.range(1000), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(left, spark.range(10**9), ["id"])
    )


def test_anti_join_keeps_null_keys_and_unmatched_duplicates(frame, either_size):
    left = frame("k int", [1, 2, 2, None])
    right = frame("k int", [1, 1, None])
    assert rows(anti_join(left, right, ["k"])) == [(None,), (2,), (2,)]


def test_merge_is_many_to_many_and_null_safe(frame, either_size):
    left = frame(
        "id int, k string, only int",
        [(n, k, 0) for n, k in enumerate(["a"] * 9 + [None, ""])],
    )
    right = frame(
        "k string, id int",
        [(k, n) for n, k in enumerate(["a"] * 6 + [None] * 5 + ["A"])],
    )
    merged = merge_on_keys(left, right, ["k"])
    assert merged.columns == ["k", "id_x", "only", "id_y"]
    assert rows(merged) == [(None, 9, 0, y) for y in range(6, 11)] + [
        ("a", x, 0, y) for x in range(9) for y in range(6)
    ]


def test_merge_compares_keys_as_strings_when_one_side_is_string(frame):
    merged = merge_on_keys(
        frame("age int", [15, 16]), frame("age string", ["15", "?"]), ["age"]
    )
    assert rows(merged) == [("15",)]


def test_sampling_detects_only_the_hot_key(spark):
    keys = spark.range(90_000).selectExpr("if(id % 3 = 0, NULL, id) AS k")
    assert list(hot_keys(keys, ["k"], piece_rows=5000).values()) == [
        pytest.approx(6, abs=1)
    ]


def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, monkeypatch, unmerged_partitions
):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    skewed = spark.range(0, 200_000, 1, 40).selectExpr("if(id % 10 > 0, 7, id) AS id")
    assert (
        largest_task_share(lookup_join(skewed, spark.range(100), ["id"], "left_semi"))
        < 0.35
    )


def test_merge_distributes_hot_key_output_across_partitions(spark):
    null_key_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id", "if(id < 0, 'x', NULL) AS k"
    )
    merged = merge_on_keys(null_key_df, null_key_df, ["k"])
    assert merged.count() == 3000**2
    assert largest_task_share(merged) < 0.35


def test_chained_large_lookups_shuffle_each_side_once_per_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    sampled, original = [], joins.hot_keys
    monkeypatch.setattr(
        joins, "hot_keys", lambda df, *args: sampled.append(df) or original(df, *args)
    )
    keys = [f"k{n}" for n in range(6)]
    table = spark.range(1000).selectExpr(
        *(f"id % {n + 2} AS {key}" for n, key in enumerate(keys))
    )
    for key in keys:
        table = lookup_join(
            table, spark.range(9).selectExpr(f"id AS {key}", f"1 AS has_{key}"), [key]
        )
    assert not any(map(frames.is_shuffled, sampled))
    assert len(re.findall(r"\bExchange ", get_physical_plan(table))) == 2 * len(keys)
    assert table.dropna().count() == 1000


def test_aqe_skew_join_handles_already_shuffled_input(spark, monkeypatch):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    shuffled = session.range(90_000).repartition(8, "id")
    skewed = shuffled.selectExpr("if(id % 9 > 0, 7, id) AS k", "id")
    lookup = session.range(100).groupBy(F.col("id").alias("k")).count()
    joined = (
        lookup_join(skewed, lookup, ["k"]).groupBy("k").agg(F.sum("id"), F.sum("count"))
    )
    joined.collect()
    assert "skew=true" in get_physical_plan(joined)


def test_merge_splits_any_number_of_hot_keys(spark, as_if_large):
    df = spark.range(1200 * 9).selectExpr("id % 1200 AS k", "id")
    assert (
        hot_keys(df, ["k"], joins.MERGE_PIECE_ROWS).filter("_pieces = 3").count()
        == 1200
    )
    merged = merge_on_keys(df, df, ["k"])
    valid_pairs = merged.filter("id_x % 1200 = id_y % 1200").distinct()
    assert merged.count() == valid_pairs.count() == 1200 * 81


def test_large_anti_join_shuffles_only_keys_of_dropped_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    payload = F.expr("transform(sequence(1, 125), n -> xxhash64(id, n)) AS kilobyte")
    left = spark.range(20_000).select("id", payload)
    right = spark.range(0, 20_000, 2)
    with stages_run(spark) as stages:
        unmatched = anti_join(left, right, ["id"]).toArrow()
    assert sorted(unmatched["id"].to_pylist()) == list(range(1, 20_000, 2))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < unmatched.nbytes / 5
