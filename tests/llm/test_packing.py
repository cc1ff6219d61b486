import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlens.llm import token_ids
from starlens.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
    tokenize_pieces,
)
from starlens.llm.queries import PACKING_VOCABULARY, packed_documents, packing_manifest
from starlens.llm.token_ids import TextEncoder, resolve_tokenizer_path
from tests.llm.support import (
    DOCS,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, rows

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=12)
FRAGMENTS = [*"aAzJΣİ.,'s1-< \n\t\x00\x1c \u0085́̌漢😀", "ll", "<|endoftext|>", "..."]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "byte_bpe_50k.json"])
def encoder(request):
    return TextEncoder(
        Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


def assert_valid_packing(manifest, records) -> list[int]:
    """Assert each token is in one piece and sequences have no gaps. Return the sequence lengths."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))
    expected = Counter()
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    actual = manifest.orderBy("offset").collect()
    sequences = defaultdict(list)
    assert Counter(tuple(row[:5]) for row in actual) == expected
    for row in actual:
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert set(sequences) == set(range(len(sequences)))
    assert max(map(sum, sequences.values())) <= 2048
    return list(map(sum, sequences.values()))


@given(texts=TEXTS)
@settings(max_examples=200, deadline=None)
def test_cached_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


def test_word_cache_size_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_MEMO_BYTES", 20_000)
    for seed in range(40):
        text = f"{generate_text(0, 20)} {generate_text(seed, 100)}"
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected
    assert len(encoder.words) < 1000


@given(HISTOGRAMS, st.integers(0, 80))
def test_subset_sum_maximizes_total_within_capacity(counts, capacity):
    reachable = {0}
    for length in Counter(counts).elements():
        reachable |= {
            total + length for total in reachable if total + length <= capacity
        }
    subset = solve_subset_sum(sorted(counts), counts, capacity)
    assert subset <= Counter(counts) and sum(subset.elements()) == max(reachable)


@given(HISTOGRAMS, st.sampled_from([1, 10**9]))
def test_plan_assigns_each_piece_once_at_any_scale(histogram, scale):
    histogram, assigned = {
        length: count * scale for length, count in histogram.items()
    }, Counter()
    for pattern, repeats in plan_sequences(histogram, 40):
        assert repeats > 0 and sum(pattern.elements()) <= 40
        assigned.update({length: count * repeats for length, count in pattern.items()})
    assert assigned == histogram


def test_plan_is_optimal_on_first_fit_decreasing_counterexample():
    assert sum(repeats for _, repeats in plan_sequences({4: 2, 3: 4}, 10)) == 2


def test_sample_corpus_needs_under_one_percent_padding(spark, medium_data):
    records = [(r["doc_id"], r["text"]) for r in read_records(medium_data, "documents")]
    lengths = assert_valid_packing(packed_documents(spark, medium_data), records)
    assert sum(lengths) > 0.99 * 2048 * len(lengths)


def test_packs_edge_case_rows_and_skewed_lengths(frame, odd_docs):
    duplicates = [(40, "the same")] * 700
    docs = odd_docs.unionByName(frame(DOCS, duplicates), allowMissingColumns=True)
    assert_valid_packing(
        packing_manifest(docs), make_edge_case_documents() + duplicates
    )


def test_pack_pieces_preserves_extra_columns(frame):
    pieces = with_conflicting_columns(
        frame("length int, offset string", [(5, "x"), (3, "y")])
    )
    packed = pack_pieces(pieces, 8).select(
        "length", "offset", "sequence_id", "piece", "`a.b`"
    )
    assert rows(packed) == [(3, 5, 0, "own", "own"), (5, 0, 0, "own", "own")]
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces, 4)


def test_assembled_sequences_contain_token_ids_and_padding(frame):
    docs = frame(DOCS, [(1, "a " * 18), (2, "b " * 12), (3, "c " * 7), (4, "d " * 10)])
    pieces = tokenize_pieces(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), capacity=16
    )
    sequences = sorted(
        assemble_sequences(pack_pieces(pieces, 16), 16, pad_id=9).collect()
    )
    a, b, c, d = (
        Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))
        .encode("a b c d")
        .ids
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [a] * 16,
        [b] * 12 + [1, a, a, 1],
        [d] * 10 + [1] + [9] * 5,
        [c] * 7 + [1],
    ]
    assert sequences[1].offsets == [0, 13]


def test_empty_input(no_docs):
    assert rows(packing_manifest(no_docs)) == []
