"""Build a type 2 slowly changing dimension (SCD2) from a log of states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.numbering import with_adjacent_value, with_running_total
from starlens.sources.folders import materialize

# Longer histories are partitioned into time blocks so that no single task holds a whole key.
MAX_WINDOW_ROWS = 2**18
# Right shifts of epoch microseconds, giving blocks of about 19 hours and a quarter second.
TIME_BLOCK_BITS = (36, 18)


def build_scd2_history(states: DataFrame, key: str, time_column: str) -> DataFrame:
    """Return the rows where a key's ``state`` changes, adding ``version`` and ``valid_to``.

    ``key`` must be non-null and ``time_column`` unique per key; a null timestamp sorts first.
    A null state means the key is absent, which is also its initial state. A change to null closes
    the current version without opening a new one.
    """
    epoch_micros = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time_column})"
    )
    states = materialize(
        states.withColumn("_at", F.expr(f"coalesce({epoch_micros}, {-(2**63)}L)"))
    )
    fits_in_window = (
        states.groupBy(key).count().filter(f"count > {MAX_WINDOW_ROWS}").isEmpty()
    )
    blocks = {f"_block_{bits}": F.shiftright("_at", bits) for bits in TIME_BLOCK_BITS}
    blocks = {} if fits_in_window else blocks
    window_args = ("_at", [key], list(blocks))

    def materialize_if_needed(df: DataFrame) -> DataFrame:
        """Materialize when using time blocks, since each step then reads its input several times."""
        return materialize(df) if blocks else df

    lagged = with_adjacent_value(
        states.withColumns(blocks), "state", "_before", *window_args
    )
    changes = materialize_if_needed(
        lagged.filter("NOT state <=> _before").drop("_before")
    )
    periods = with_adjacent_value(
        changes, time_column, "valid_to", *window_args, following=True
    )
    versions = materialize_if_needed(
        periods.filter("state IS NOT NULL").withColumn("_one", F.lit(1))
    )
    numbered = with_running_total(versions, "_one", *window_args).withColumn(
        "version", F.expr("int(running)")
    )
    return numbered.drop("_at", "_one", "running", "total", *blocks)
