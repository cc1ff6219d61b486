"""Convert revisions to a retract stream so that sums reflect the latest row per key."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Lets executors run the helpers below without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each state entry holds up to 2**8 consecutive keys to amortize the fixed cost of a Python call.
KEY_BUCKET_BITS = 8

PandasBatches = Iterator[pd.DataFrame]


def to_retract_stream(
    revisions_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's new latest row with ``sign`` 1 and the row it supersedes with ``sign`` -1.

    The key and ``order_by`` columns must be integers, and other columns integers or strings; only
    strings may be null. A batch reads and writes state only for its own keys. Rows are deduplicated
    to the latest per key before the shuffle, so hot keys do not cause skew.
    """
    columns = [key, *order_by, *revisions_df.drop(key, *order_by).columns]
    revisions_df = revisions_df.select(*columns)
    sort_key_len = 1 + len(order_by)
    schema = revisions_df.schema.toNullable()

    def deduplicate_batches(batches: PandasBatches) -> PandasBatches:
        for pdf in batches:
            yield pdf.sort_values(list(order_by)).drop_duplicates(key, keep="last")

    def update_state(
        _: tuple, batches: PandasBatches, state: GroupState
    ) -> PandasBatches:
        previous = (
            {row[0]: tuple(row) for row in json.loads(state.get[0])}
            if state.exists
            else {}
        )
        latest = dict(previous)
        for pdf in batches:
            for row in zip(*(pdf[name].tolist() for name in columns)):
                if row[:sort_key_len] > latest.get(row[0], ())[:sort_key_len]:
                    latest[row[0]] = row
        upserts = [
            row for row_key, row in latest.items() if row is not previous.get(row_key)
        ]
        if upserts:
            state.update((json.dumps(list(latest.values())),))
            retractions = (
                (*previous[row[0]], -1) for row in upserts if row[0] in previous
            )
            yield pd.DataFrame(
                [*((*row, 1) for row in upserts), *retractions],
                columns=[*columns, "sign"],
            )

    bucketed = revisions_df.mapInPandas(deduplicate_batches, schema)
    bucketed = bucketed.withColumn(
        "_bundle", F.shiftright(key, KEY_BUCKET_BITS)
    ).groupBy("_bundle")
    output_schema = f"{schema.toDDL()}, sign int"
    return bucketed.applyInPandasWithState(
        update_state,
        output_schema,
        "latest string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
