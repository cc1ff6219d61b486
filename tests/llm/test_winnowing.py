from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starlens.llm import successors
from starlens.llm.expected import EDITED_TEXTS_SQL
from starlens.llm.queries import document_fingerprints
from starlens.llm.winnowing import fingerprint_documents, winnow
from tests.llm.support import (
    DOCS,
    assert_matches_sql,
    assert_no_python_workers,
    sort_records,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_records, rows

SPARK_SEED = 42


def winnow_in_a_loop(
    text: str | None, k: int = 5, window: int = 8
) -> list[tuple[int, int]]:
    """Compute a reference fingerprint: the rightmost minimum rolling hash in each window."""
    word_hashes = [
        xxh64_intdigest(word, SPARK_SEED)
        for word in (text or "").lower().encode().split()
    ]
    word_hashes += [0] * (k - len(word_hashes)) if word_hashes else []
    rolling_hash, gram_hashes = 0, []
    for pos, word_hash in enumerate(word_hashes):
        if pos >= k:
            rolling_hash ^= word_hashes[pos - k] << (k - 1)
        rolling_hash = (rolling_hash << 1 ^ word_hash) % 2**64
        if pos >= k - 1:
            gram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    starts = range(max(len(gram_hashes) - window + 1, 1) if gram_hashes else 0)
    windows = (range(start, min(start + window, len(gram_hashes))) for start in starts)
    selected = {
        min(positions, key=lambda pos: (gram_hashes[pos] >> 31, -pos))
        for positions in windows
    }
    return [(pos, gram_hashes[pos]) for pos in sorted(selected)]


def pair_adjacent_records(records: list[tuple[int, str]]) -> list[tuple[int, str, str]]:
    """Pair each record with its successor's text, ordered cyclically by ID and signed text hash."""
    ordered = sorted(
        records, key=lambda r: (r[0], xxh64_intdigest(r[1], SPARK_SEED) ^ 2**63)
    )
    return sort_records(
        (*record, next_text)
        for record, (_, next_text) in zip(ordered, ordered[1:] + ordered[:1])
    )


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (6, 3), (11, 13)])
def test_edge_case_fingerprints_match_reference(odd_docs, k, window):
    actual = fingerprint_documents(
        odd_docs.withColumn("fingerprint", F.lit(1)), k, window
    ).collect()
    assert len(actual) == len(make_edge_case_documents())
    for row in actual:
        assert [tuple(entry) for entry in row.fingerprint] == winnow_in_a_loop(
            row.text, k, window
        )
        assert row["a.b"] == "own"


def test_hash_ties_select_rightmost_position(frame):
    (row,) = fingerprint_documents(
        frame(DOCS, [(1, "la " * 10)]), k=2, window=4
    ).collect()
    assert [entry.position for entry in row.fingerprint] == [3, 4, 5, 6, 7, 8]


def test_twelve_word_overlap_is_detected_at_correct_offset(frame):
    pairs = [
        (
            n % 17,
            f"{generate_text(n, 20)} {shared} x",
            f"{generate_text(-n, n % 17)} {shared.upper()} y z",
        )
        for n in range(1, 300)
        for shared in [generate_text(1000 + n, 12)]
    ]
    df = frame("lead int, a string, b string", pairs)
    for offset, left, right in df.select("lead", winnow(df.a), winnow(df.b)).collect():
        assert {(pos - 20, gram) for pos, gram in left} & {
            (pos - offset, gram) for pos, gram in right
        }


def test_sample_corpus_fingerprints_and_similarities_match_reference(
    spark, sample_data
):
    result_df = document_fingerprints(spark, sample_data)
    assert_no_python_workers(result_df)
    assert_matches_sql(result_df, EDITED_TEXTS_SQL, sample_data, "documents")
    texts = {
        record["doc_id"]: record["text"]
        for record in read_records(sample_data, "documents")
    }
    for row in result_df.collect():
        text = texts[row.doc_id]
        next_text = texts[(row.doc_id + 1) % len(texts)]
        edited_text = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        original_fp, edited_fp, next_fp = map(
            winnow_in_a_loop, (text, edited_text, next_text)
        )
        assert row.fingerprint == " ".join(
            f"{pos}:{gram % 2**64:X}" for pos, gram in original_fp
        )
        assert row.edited_fingerprint == " ".join(
            f"{pos}:{gram % 2**64:X}" for pos, gram in edited_fp
        )
        for similarity, other_fp in (
            (row.near_edited, edited_fp),
            (row.near_next, next_fp),
        ):
            a = {gram for _, gram in original_fp}
            b = {gram for _, gram in other_fp}
            assert similarity == pytest.approx(len(a & b) / len(a | b))


def test_single_null_text_document_is_its_own_successor(spark, frame, data_folder):
    result_df = document_fingerprints(
        spark, data_folder(documents=frame(DOCS, [(3, None)]))
    )
    assert rows(result_df) == [(3, 0, sha256().hexdigest(), "", "", 1.0, 1.0)]


def test_successors_cross_blocks_and_handle_edge_case_ids(frame, monkeypatch):
    monkeypatch.setattr(successors, "MIN_BLOCK_ROWS", 2)
    ids = [-(2**63), 2**53, 2**53 + 1, 2**63 - 1, *range(0, 900, 7), *range(0, 900, 21)]
    records = [(doc_id, f"t{n}") for n, doc_id in enumerate(ids)] + [(7, "same")] * 2
    docs_df = frame(DOCS, [*records, (None, "apart")]).repartition(3)
    result_df = successors.with_successor(docs_df, F.col("text"))
    assert rows(result_df) == [(None, "apart", None), *pair_adjacent_records(records)]


def test_skewed_id_with_duplicates_is_spread_across_partitions(
    frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(successors, "MAX_ID_ROWS", 100)
    records = [(n, f"t{n}") for n in range(2000)] + [
        (500, f"u{n}") for n in range(2000)
    ]
    records += [(500, "same")] * 4000
    result_df = successors.with_successor(
        frame(DOCS, records).repartition(3), F.col("text")
    )
    assert rows(result_df) == pair_adjacent_records(records)
    assert (
        max(
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2500
    )


def test_empty_corpus_returns_no_rows(spark, no_docs, data_folder):
    assert rows(document_fingerprints(spark, data_folder(documents=no_docs))) == []
