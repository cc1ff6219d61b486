from functools import partial

import pytest

from starlens.llm import families
from starlens.llm.jaccard_join import drop_near_duplicates, link_documents
from starlens.llm.queries import linked_documents
from tests.llm.support import (
    DOCS,
    are_similar,
    replace_random_words,
    sort_records,
    brute_force_components_and_degrees,
    make_edge_case_documents,
    generate_text,
    shingles_of,
)
from tests.support import read_records, rows


def brute_force_jaccard_join(records, width, percent):
    shingle_sets = [shingles_of(text, width) for _, text in records]
    components, degrees = brute_force_components_and_degrees(
        shingle_sets, partial(are_similar, percent=percent)
    )
    ids = [doc_id for doc_id, _ in records]
    min_ids = [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
    return sort_records(zip(ids, map(len, shingle_sets), min_ids, degrees))


def make_skewed_corpus():
    """Build a skewed corpus of overlapping documents.

    Includes near-duplicates above and below the threshold, a similarity chain, a shared passage
    and exact duplicates.
    """
    base_text = generate_text(1, 120)
    passage = generate_text(2, 80)
    words = generate_text(3, 400).split()
    texts = [replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(120)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{passage} {generate_text(100 + n, n % 40)}" for n in range(120)]
    texts += [" ".join(words[:length]) for length in range(1, 40)]
    texts += [generate_text(4, 60)] * 100
    return [((7919 * n) % 1009, text) for n, text in enumerate(texts)]


def test_sample_corpus_links_match_brute_force(spark, sample_data):
    records = [(r["doc_id"], r["text"]) for r in read_records(sample_data, "documents")]
    assert rows(linked_documents(spark, sample_data)) == brute_force_jaccard_join(
        records, 4, 85
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_skewed_corpus_links_match_brute_force(frame, as_if_crowded, count_links):
    records = make_skewed_corpus()
    result_df = link_documents(frame(DOCS, records).repartition(3), 4, 85, count_links)
    assert rows(result_df) == [
        row[: 3 + count_links] for row in brute_force_jaccard_join(records, 4, 85)
    ]


@pytest.mark.parametrize("known_sets", [1, 4])
def test_duplicate_signatures_do_not_affect_links(
    frame, as_if_large, monkeypatch, known_sets
):
    monkeypatch.setattr(families, "MAX_COPIED_SETS", known_sets)
    records = make_skewed_corpus()
    records += [
        (2000 + n, text.upper()) for n, (_, text) in enumerate(records[::3])
    ] + records[::7]
    result_df = link_documents(frame(DOCS, records).repartition(5), 4, 85)
    assert rows(result_df) == brute_force_jaccard_join(records, 4, 85)


def test_edge_cases_and_threshold_boundary(frame, odd_docs):
    words = generate_text(20, 24).split()
    boundary_cases = [
        (20, " ".join(words[:20])),
        (21, " ".join(words[:23])),
        (22, " ".join(words[:16])),
    ]
    docs_df = odd_docs.unionByName(
        frame(DOCS, boundary_cases), allowMissingColumns=True
    )
    actual = rows(link_documents(docs_df, 4, 85))
    assert actual == brute_force_jaccard_join(
        make_edge_case_documents() + boundary_cases, 4, 85
    )
    assert {(20, 17, 20, 1), (21, 20, 20, 1), (22, 13, 22, 0), (2, 0, 2, 0)} <= set(
        actual
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame, odd_docs):
    near_duplicates_df = frame(
        DOCS,
        [
            (30, replace_random_words(generate_text(9, 70), 1, 1)),
            (31, replace_random_words(generate_text(10, 30_000), 1, 300)),
        ],
    )
    deduped_df = drop_near_duplicates(
        odd_docs.unionByName(near_duplicates_df, allowMissingColumns=True)
    )
    assert deduped_df.columns == odd_docs.columns
    expected_ids = [None, -(2**63), 1, 2, 3, 4, 6, 7, 7, 11, 12, 13, 30, 31]
    assert [doc_id for doc_id, in rows(deduped_df.select("doc_id"))] == expected_ids
    assert deduped_df.filter(
        "doc_id < 30 AND (unit <> 'own' OR `a.b` <> 'own')"
    ).isEmpty()


def test_empty_input(no_docs):
    assert rows(link_documents(no_docs)) == []
    assert rows(drop_near_duplicates(no_docs)) == []
