"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import language_id, packing, pivot_search, toxicity, warc, winnowing
from starlens.llm.jaccard_join import link_documents
from starlens.llm.license_rules import BASE_RULES, RULES
from starlens.llm.licenses import scan_licenses
from starlens.llm.piece_lattice import load_vocabulary
from starlens.llm.piece_sampling import sample_segmentations
from starlens.llm.substring_dedup import remove_repeated_passages
from starlens.llm.successors import with_successor
from starlens.llm.tables import read_table
from starlens.llm.token_ids import resolve_tokenizer_path
from starlens.llm.training import is_held_out
from starlens.operators.frames import spread
from starlens.sources.folders import ScratchFolder, materialize, get_shared_root

PACKING_VOCABULARY = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, and report what was removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_passages(docs)
    return deduplicated_df.select(
        "doc_id", "n_words", "removed_words", "removed", "text"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and measure the fingerprint's sensitivity to a large edit.

    The edit replaces the second half of the text with the start of the next document.
    ``near_edited`` and ``near_next`` are the similarities to the edited text and the next document.
    """
    text = F.coalesce("text", F.lit(""))
    doc_struct = F.struct(
        text.alias("text"), winnowing.winnow(text).alias("fingerprint")
    )
    paired_df = with_successor(read_table(spark, data_dir, "documents"), doc_struct)
    with_length_df = paired_df.withColumn("n_chars", F.length("own.text"))
    first_half_sql = "left(own.text, n_chars - (n_chars >> 1))"
    next_prefix_sql = "left(next.text, n_chars >> 1)"
    edited_df = with_length_df.withColumn(
        "text", F.expr(f"concat_ws('', {first_half_sql}, {next_prefix_sql})")
    )
    fingerprint = F.col("own.fingerprint")
    edited_fingerprint = F.col("fingerprint")
    next_fingerprint = F.coalesce("next.fingerprint", F.array())
    return winnowing.fingerprint_documents(edited_df).select(
        "doc_id",
        F.col("n_chars").cast("bigint"),
        F.sha2("text", 256).alias("edited_sha256"),
        winnowing.format_fingerprint(fingerprint).alias("fingerprint"),
        winnowing.format_fingerprint(edited_fingerprint).alias("edited_fingerprint"),
        winnowing.fingerprint_similarity(fingerprint, edited_fingerprint).alias(
            "near_edited"
        ),
        winnowing.fingerprint_similarity(fingerprint, next_fingerprint).alias(
            "near_next"
        ),
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at 85% similarity of 4-word shingles."""
    return link_documents(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=85
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, each with a round-trip check."""
    vocabulary = load_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return sample_segmentations(_read_texts(spark, data_dir), vocabulary)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, read them back, and return each page's record and payload digest.

    Sizes and digests are computed from the bytes read back; revisit records use the response they
    refer to. Archives are kept in the new directory ``output_dir`` if given, and deleted otherwise.
    """
    scratch_dir = ScratchFolder(spark, get_shared_root(spark), "starlens-archives")
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    try:
        warc.write_archives(
            read_table(spark, data_dir, "pages"), output_dir or scratch_dir.path
        )
        records = warc.read_archives(spark, output_dir or scratch_dir.path)
        records = materialize(
            records.withColumns(payload_cols).drop("payload", "stated_digest")
        )
    finally:
        scratch_dir.remove()
    resolved_df = warc.resolve_revisits(records, *payload_cols)
    return resolved_df.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url", "stored_bytes"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the packing manifest."""
    return packing_manifest(_read_texts(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    pieces = packing.tokenize_pieces(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a toxicity model trained without the held-out third of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )
    scored_df = toxicity.score_toxicity(_read_texts(spark, data_dir), model, "score")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", _held_out_flag(), "score", predicted)


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by quantized inner product."""
    vectors = pivot_search.quantize(read_table(spark, data_dir, "embeddings"))
    table = pivot_search.build_pivot_table(vectors)
    return pivot_search.top_k(table, table.rows.filter("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(~is_held_out()))
    predictions = language_id.identify_languages(_read_texts(spark, data_dir), model)
    language = F.col("language.lang").alias("lang_pred")
    return predictions.select("doc_id", _held_out_flag(), language, "language.score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match positions for the three base phrases.

    The base columns count every match, including those suppressed by a more specific detection.
    """
    docs = scan_licenses(_read_texts(spark, data_dir))
    labels_by_rule = {RULES.index(rule): rule.label for rule in BASE_RULES}
    label_map = F.map_from_arrays(
        F.lit(list(labels_by_rule)), F.lit(list(labels_by_rule.values()))
    )
    base_matches = F.filter(
        "licenses.matches", lambda match: match["rule"].isin(*labels_by_rule)
    )
    base_labels = F.array_distinct(
        F.transform(base_matches["rule"], lambda rule: label_map[rule])
    )
    labels = F.array_union(base_labels, "licenses.labels")
    return docs.select(
        "doc_id",
        F.col("licenses.n_words").cast("bigint").alias("n_words"),
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["first_word"]).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        "licenses.score",
        "licenses.detections",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _held_out_flag() -> Column:
    return F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
