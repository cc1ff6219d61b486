"""Cluster texts by the Jaccard similarity of their word shingles.

The near-duplicate join and paragraph deduplication share these steps, each with its own scheme:

1. Deduplicate identical shingle sets, regardless of how many texts share them.
2. Compute signatures for the distinct sets and group matching sets into candidate families.
3. Compute the exact similarity within each family.
4. Take the connected components of the similarity graph as the clusters.

Shingles and whole sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.families import find_families
from starlens.llm.signatures import SignatureScheme
from starlens.llm.stars import merge_stars
from starlens.llm.texts import Shingler, slice_batches
from starlens.llm.verification import SimilarityVerifier
from starlens.operators.joins import lookup_join, bloom_lookup_join
from starlens.sources.folders import Materializer


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that tolerates duplicate and null ids."""
    return F.xxhash64("doc_id", "text", F.isnull("text"))


def cluster_similar_texts(
    texts: DataFrame,
    shingler: Shingler,
    scheme: SignatureScheme,
    store: Materializer,
    count_links: bool = False,
) -> DataFrame:
    """Cluster ``texts``, which has the columns ``unit`` (a hash key), ``doc_id`` and ``text``.

    Returns every row without its text, adding ``n_shingles``, ``class_key`` (null if the row has
    no match) and ``component_id``, the smallest ``doc_id`` in its cluster. With ``count_links``,
    ``n_links`` is the number of other rows it directly matches. Empty shingle sets never match.
    """
    keyed = store(_with_set_keys(texts, shingler))
    groups = keyed.filter("n_shingles > 0").groupBy("set_key")
    min_aggs = (F.min(name).alias(name) for name in ("unit", "doc_id", "n_shingles"))
    distinct_sets = store(groups.agg(F.count("*").alias("copies"), *min_aggs))
    families = find_families(texts, distinct_sets, shingler, scheme, store)

    members = store(distinct_sets.drop("doc_id").join(families, "set_key"))
    candidates = bloom_lookup_join(
        texts.select("unit", "text"), members, ["unit"], "inner"
    )
    candidates = store(candidates.distinct())
    edges = SimilarityVerifier(shingler, scheme.percent, store).links(
        candidates, count_links
    )

    clustered = lookup_join(
        keyed, store(_cluster_linked_sets(distinct_sets, edges, store)), ["set_key"]
    )
    clustered = clustered.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    clustered = clustered.drop("set_key").fillna({"n_links": 0})
    return clustered if count_links else clustered.drop("n_links")


def _cluster_linked_sets(
    distinct_sets: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Assign a cluster to each shingle set that matches another set or occurs in multiple rows."""
    degrees = edges.groupBy("set_key").agg(F.sum("links").alias("links"))
    linked_sets = distinct_sets.join(
        merge_stars(edges, store).join(degrees, "set_key"), "set_key", "left"
    )
    linked_sets = store(
        linked_sets.filter("copies > 1 OR component IS NOT NULL").selectExpr(
            "set_key",
            "doc_id",
            "coalesce(component, set_key) AS class_key",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    component_ids = store(
        linked_sets.groupBy("class_key").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup_join(linked_sets.drop("doc_id"), component_ids, ["class_key"])


def _with_set_keys(texts: DataFrame, shingler: Shingler) -> DataFrame:
    def add_set_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingler(batch["text"])
            keyed_batch = batch.drop_columns("text").append_column(
                "set_key", pa.array(sets.keys())
            )
            yield keyed_batch.append_column("n_shingles", pa.array(sets.sizes))

    base_schema = texts.drop("text").schema.toNullable().toDDL()
    return texts.mapInArrow(
        add_set_keys, f"{base_schema}, set_key bigint, n_shingles bigint"
    )
