from hypothesis import example, given, settings
from hypothesis import strategies as st

from starlens.operators.numbering import assign_ids, top_n_per_group, with_running_total
from tests.support import get_physical_plan, rows


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), unique=True, max_size=40))
@example([2**63 - 1, -(2**63), 0, -1, 4095, 4096])
def test_ids_are_sequential_in_key_order(frame, keys):
    numbered = assign_ids(frame("key bigint", keys).repartition(3), "key", "n")
    assert rows(numbered.select("n", "key")) == list(enumerate(sorted(keys), 1))


def test_ids_are_sequential_per_group_across_blocks(spark):
    lines = spark.range(0, 30_000, 1, 5).selectExpr("id", "id % 3 AS file")
    numbered = assign_ids(lines, "id", "n", start=0, by=["file"])
    assert numbered.filter("n = id DIV 3").count() == 30_000


def test_running_total_is_independent_of_block_partitioning(spark):
    weights = spark.range(200).selectExpr(
        "id", "id % 7 AS w", "id DIV 50 AS coarse", "id DIV 5 AS fine"
    )
    unpartitioned, partitioned = (
        rows(
            with_running_total(weights, "w", "id", blocks=blocks).select(
                "id", "running", "total"
            )
        )
        for blocks in ([], ["coarse", "fine"])
    )
    assert unpartitioned == partitioned
    assert unpartitioned[3] == (3, 6, 594)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id", "id % 2 AS parity")
    top_df = top_n_per_group(df, ["parity"], "id DESC", 2)
    assert rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
