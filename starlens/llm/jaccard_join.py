"""Exact self-join of documents on the Jaccard similarity of word n-grams, using PartEnum.

Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set is
the distinct n-grams of ``shingle_words`` words in its full text; a shorter text is one shingle. Two
documents are linked if their intersection is at least ``percent`` of their union. A null or
blank text has an empty set and no links.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.signatures import PartEnum
from starlens.llm.similar_texts import row_key, cluster_similar_texts
from starlens.llm.texts import shingle_sets
from starlens.llm.workers import use_small_batches
from starlens.operators.joins import lookup_join
from starlens.sources.folders import Materializer, materialize, scratch_space

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def link_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    ``count_links`` adds ``n_links``, the number of other rows linked to this one. In a very large
    near-duplicate cluster, counting compares each outlier against every other text. Disable it
    when there are many outliers, as finding connected components does not need those comparisons.

    Duplicate rows count as copies of each other, and rows that share only an id are unrelated. Rows
    with a null id are included; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    with scratch_space(docs.sparkSession) as store:
        clusters = _cluster_documents(docs, shingle_words, percent, store, count_links)
        count_columns = ["n_links"] if count_links else []
        return materialize(
            clusters.select("doc_id", "n_shingles", "component_id", *count_columns)
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one row, with all its columns, per connected component of near-duplicate documents.

    The row with the smallest id is kept; null ids sort last, and a hash of the text breaks ties.
    Rows with the same id and text are deduplicated to one, even if the text is blank.
    """
    with scratch_space(docs.sparkSession) as store:
        clusters = _cluster_documents(
            docs, shingle_words, percent, store, count_links=False
        )
        unit_counts = store(clusters.groupBy("unit", "doc_id", "class_key").count())
        has_duplicate_rows = not unit_counts.filter("count > 1").isEmpty()
        linked = unit_counts.filter("class_key IS NOT NULL")
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "unit"))[
            "unit"
        ].alias("keeper")
        linked = lookup_join(
            linked,
            store(linked.groupBy("class_key").agg(representative)),
            ["class_key"],
        )
        duplicate_keys = materialize(linked.filter("unit <> keeper").select("unit"))
    keyed_docs = docs.select(row_key().alias("unit"), F.struct("*").alias("row"))
    deduped = lookup_join(keyed_docs, duplicate_keys, ["unit"], "left_anti")
    return (deduped.dropDuplicates(["unit"]) if has_duplicate_rows else deduped).select(
        "row.*"
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    store: Materializer,
    count_links: bool,
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    keyed_docs = docs.select(row_key().alias("unit"), "doc_id", "text")
    shingle = partial(shingle_sets, width=shingle_words)
    return cluster_similar_texts(
        keyed_docs, shingle, PartEnum(percent), store, count_links
    )
