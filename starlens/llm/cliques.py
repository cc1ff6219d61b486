"""Find a clique of near-duplicates in a very large family without pairwise comparisons.

A family's consensus is the c elements that occur in a majority of its sampled sets. If one set has
m missing and e extra elements, and another has m' and e', their intersection is at least c - m - m'
and their union at most c + e + e'. All sets for which (c - 2m) / (c + 2e) meets the threshold are
therefore pairwise linked. The sample affects only the clique's size, never the final result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import find_sorted
from starlens.llm.texts import Shingler, slice_batches
from starlens.operators.joins import lookup_join
from starlens.sources.folders import Materializer

MEMBER_COLUMNS = ("family", "set_key", "copies")


def clique_links(
    sets: DataFrame,
    sample: DataFrame,
    shingle: Shingler,
    percent: int,
    store: Materializer,
) -> DataFrame:
    """Return each ``family``'s clique: a row per ``set_key`` with a shared ``root`` and ``links``.

    ``links`` is the sum of ``copies`` over the clique's other sets. All of a family's texts in
    ``sample`` are loaded into one task, so the sample must be small for each family.
    """
    by_family = sample.select("family", "text").groupBy("family")
    consensus = by_family.applyInArrow(
        lambda texts: _compute_consensus(shingle, texts),
        "family bigint, consensus binary",
    )
    candidates = lookup_join(
        sets.select(*MEMBER_COLUMNS, "text"), store(consensus), ["family"], "inner"
    )
    schema = sets.select(*MEMBER_COLUMNS).schema
    members = store(
        candidates.mapInArrow(partial(_find_clique_members, shingle, percent), schema)
    )
    cliques = members.groupBy("family").agg(
        F.min("set_key").alias("root"), F.sum("copies").alias("total")
    )
    linked = lookup_join(members, store(cliques), ["family"]).filter("total > copies")
    return linked.selectExpr("family", "set_key", "root", "total - copies AS links")


def is_in_clique(elements: np.ndarray, consensus: np.ndarray, percent: int) -> bool:
    """Check whether a set is close enough to the sorted ``consensus`` to belong to the clique."""
    overlap = np.count_nonzero(find_sorted(consensus, elements) >= 0)
    missing = len(consensus) - overlap
    extra = len(elements) - overlap
    return 100 * (len(consensus) - 2 * missing) >= percent * (
        len(consensus) + 2 * extra
    )


def _compute_consensus(shingle: Shingler, sample: pa.Table) -> pa.Table:
    shingles = [
        shingle(batch["text"]).values for batch in slice_batches(sample.to_batches())
    ]
    elements, counts = np.unique(np.concatenate(shingles), return_counts=True)
    majority = elements[2 * counts > len(sample)]
    return pa.table({"family": sample["family"][:1], "consensus": [majority.tobytes()]})


def _find_clique_members(
    shingle: Shingler, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        values, offsets = shingle(batch["text"])
        pairs = zip(np.split(values, offsets[1:-1]), batch["consensus"])
        is_member = [
            is_in_clique(elements, np.frombuffer(consensus.as_py(), np.uint64), percent)
            for elements, consensus in pairs
        ]
        yield batch.select(MEMBER_COLUMNS).filter(np.array(is_member))
