"""Training data selection for classifiers: a deterministic holdout split and bounded sampling."""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1000
# Maximum fraction of the sample's byte budget that a single training text may use.
MAX_TEXT_SHARE = 1 / 16


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set (one third of ids), or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def collect_training_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect ``label`` and untruncated ``text``, up to ``max_rows`` and about ``max_bytes``.

    Each label gets an equal share of both limits. Sampling uses a hash of the whole row, so
    neither the sample nor its order depends on partitioning.
    """
    with_size = examples.withColumn(
        "size", F.coalesce(F.octet_length("text"), F.lit(0))
    )
    eligible = with_size.filter(F.col("size") <= max_bytes * MAX_TEXT_SHARE)
    return (
        balanced_sample(eligible, max_rows, max_bytes).select("label", "text").toArrow()
    )


def balanced_sample(df: DataFrame, max_rows: int, max_size: int) -> DataFrame:
    """Downsample each non-null ``label`` to an equal share of the row and total ``size`` limits."""
    totals = (
        df.filter("label IS NOT NULL").groupBy("label").agg(F.count("*"), F.sum("size"))
    )
    totals = totals.orderBy("label").take(MAX_LABELS + 1)
    if len(totals) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    if not totals:
        return df.filter("label IS NOT NULL")
    factor_by_label = {
        label: len(totals) * max(count / max_rows, size / max_size)
        for label, count, size in totals
    }
    downsample_factor = F.create_map(*map(F.lit, chain(*factor_by_label.items())))[
        F.col("label")
    ]
    sample_key = F.shiftrightunsigned(F.xxhash64("*"), 11) / 2**53 * downsample_factor
    return (
        df.withColumn("draw", sample_key)
        .filter("draw < 1")
        .orderBy("draw")
        .limit(max_rows)
    )
