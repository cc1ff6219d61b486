"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, documents, data directory). Its output is checkpointed to
Parquet and read back by the next stage, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.jaccard_join import drop_near_duplicates
from starlens.llm.language_id import filter_by_language, train_language_model
from starlens.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from starlens.llm.queries import PACKING_VOCABULARY, packing_manifest
from starlens.llm.substring_dedup import remove_repeated_passages
from starlens.llm.tables import read_table
from starlens.llm.token_ids import resolve_tokenizer_path
from starlens.llm.toxicity import drop_toxic, train_toxicity
from starlens.llm.training import is_held_out
from starlens.operators.frames import spread
from starlens.sources.folders import Materializer, materialize, scratch_space


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return filter_by_language(docs, train_language_model(docs.filter(~is_held_out())))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity(docs, labels))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on 5-word shingles)."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages seen in an earlier document, and drop documents that lose all words."""
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("bigint"))
    filtered = cleaned.filter("removed_words = 0 OR removed_words < n_words")
    return filtered.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 2,048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("jaccard_join", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing manifest."""
    with scratch_space(spark) as store:
        return materialize(pack(spark, _clean_documents(spark, sf_dir, store), sf_dir))


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but return the padded token id sequences instead of the manifest."""
    with scratch_space(spark) as store:
        pieces = tokenize_pieces(
            _clean_documents(spark, sf_dir, store),
            resolve_tokenizer_path(PACKING_VOCABULARY),
        )
        return assemble_sequences(pack_pieces(pieces))


def _clean_documents(
    spark: SparkSession, sf_dir: str, store: Materializer
) -> DataFrame:
    """Run every stage except packing and return the cleaned documents."""
    docs = spread(read_table(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return docs
