import math
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starlens.llm.piece_lattice import load_vocabulary
from starlens.llm.piece_sampling import decode_pieces, sample_segmentations
from starlens.llm.queries import SENTENCEPIECE_MODEL, sampled_segmentations
from starlens.llm.tables import read_table
from starlens.llm.token_ids import resolve_tokenizer_path
from tests.llm.support import DOCS, sort_records, make_edge_case_documents
from tests.support import read_records, rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@pytest.fixture(scope="module")
def all_segmentations(vocabulary, processor):
    """Return a function that maps every segmentation of a text to its probability."""

    def segment(suffix: str) -> list[tuple[int, ...]]:
        prefixes = [
            (n, processor.piece_to_id(suffix[:n])) for n in range(1, len(suffix) + 1)
        ]
        paths = [
            (head, *tail)
            for n, head in prefixes
            if head
            for tail in segment(suffix[n:])
        ]
        return paths if suffix else [()]

    def compute_probabilities(text: str, alpha: float) -> dict[tuple[int, ...], float]:
        paths = segment(f" {text}".replace(" ", "▁"))
        weights = [
            math.exp(alpha * vocabulary.log_probs[list(ids)].sum()) for ids in paths
        ]
        return {ids: weight / sum(weights) for ids, weight in zip(paths, weights)}

    return compute_probabilities


def test_samples_are_distinct_and_decode_to_original_text(
    spark, sample_data, processor
):
    texts = {
        record["doc_id"]: record["text"]
        for record in read_records(sample_data, "documents")
    }
    samples = defaultdict(set)
    for row in sampled_segmentations(spark, sample_data).collect():
        assert row.round_trip and processor.decode(row.ids) == texts[row.doc_id]
        assert row.log_prob < 0 and row.log_inclusion <= 0
        samples[row.doc_id].add(tuple(row.ids))
    assert {doc_id: len(paths) for doc_id, paths in samples.items()} == dict.fromkeys(
        texts, 3
    )


def test_large_k_returns_every_segmentation_once(frame, vocabulary, all_segmentations):
    expected = all_segmentations("the  cats", 0.5)
    actual = sample_segmentations(
        frame(DOCS, [(1, "the  cats")]), vocabulary, 10_000
    ).collect()
    assert len(actual) == len(expected) > 100
    assert {tuple(row.ids): math.exp(row.log_prob) for row in actual} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in actual} == {0.0}


def test_distribution_matches_sampling_without_replacement(
    spark, vocabulary, all_segmentations
):
    probs = all_segmentations("an ox", 0.15)
    num_docs = 20_000
    docs = spark.range(num_docs).selectExpr("id AS doc_id", "'an ox' AS text")
    samples = (
        sample_segmentations(docs, vocabulary, k=3, alpha=0.15).toArrow().to_pylist()
    )
    expected = Counter()
    for a, b, c in permutations(probs, 3):
        joint_prob = probs[a] * probs[b] / (1 - probs[a]) * probs[c]
        joint_prob /= 1 - probs[a] - probs[b]
        expected.update({(1, a): joint_prob, (2, b): joint_prob, (3, c): joint_prob})
    counts = Counter((row["sample"], tuple(row["ids"])) for row in samples)
    assert counts.keys() <= expected.keys()
    assert {key: counts[key] / num_docs for key in expected} == pytest.approx(
        expected, abs=0.012
    )
    total = (
        sum(math.exp(row["log_prob"] - row["log_inclusion"]) for row in samples)
        / num_docs
    )
    assert total == pytest.approx(1, abs=0.02)


def test_samples_depend_on_row_and_seed_but_not_on_partitions(
    spark, sample_data, vocabulary
):
    docs = read_table(spark, sample_data, "documents")
    baseline = rows(sample_segmentations(docs, vocabulary))
    assert rows(sample_segmentations(docs.repartition(5), vocabulary)) == baseline
    assert rows(sample_segmentations(docs, vocabulary, seed=1)) != baseline


def test_edge_case_texts_round_trip(odd_docs, vocabulary):
    decoded = decode_pieces(sample_segmentations(odd_docs, vocabulary, k=2), vocabulary)
    expected = [
        (n, text or "", True)
        for n, text in make_edge_case_documents()
        for _ in range(1 + bool(text))
    ]
    assert rows(decoded.select("doc_id", "text", "round_trip")) == sort_records(
        expected
    )


def test_long_text_without_spaces_has_no_forced_piece_boundaries(
    frame, vocabulary, processor
):
    texts = {1: "x" * 70_000, 2: "ab" * 20_000}
    alpha = 0.5
    boundary_crossings = []
    weights = alpha * vocabulary.log_probs
    log_normalizers = {}
    for doc_id, text in texts.items():
        prefixed, forward = f"▁{text}", [0.0]
        for stop in range(1, len(prefixed) + 1):
            starts = range(max(stop - 16, 0), stop)
            ids = [
                (start, processor.piece_to_id(prefixed[start:stop])) for start in starts
            ]
            forward.append(
                np.logaddexp.reduce([forward[pos] + weights[i] for pos, i in ids if i])
            )
        log_normalizers[doc_id] = forward[-1]
    docs = frame(DOCS, list(texts.items())).coalesce(1)
    for row in sample_segmentations(docs, vocabulary, 8, alpha).collect():
        assert row.round_trip
        expected = weights[row.ids].sum() - log_normalizers[row.doc_id]
        assert row.log_prob == pytest.approx(expected, abs=1e-4)
        end_offsets = np.cumsum(
            [len(piece) for piece in processor.id_to_piece(row.ids)]
        )
        boundary_crossings.append([2**14 not in end_offsets, 2**15 not in end_offsets])
    assert len(boundary_crossings) == 16 and np.any(boundary_crossings, axis=0).all()


def test_decode_handles_null_and_invalid_ids(frame, vocabulary, processor):
    hello_ids = processor.encode("Hello")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    records = [
        (None,),
        ([],),
        ([1, *hello_ids, None, -4, 10**6, 2],),
        ([*hello_ids, lead_byte_id],),
    ]
    decoded = decode_pieces(frame("ids array<int>", records), vocabulary)
    assert [row.text for row in decoded.collect()] == [None, "", "Hello", "Hello�"]


def test_empty_input(no_docs, vocabulary):
    assert rows(sample_segmentations(no_docs, vocabulary)) == []
