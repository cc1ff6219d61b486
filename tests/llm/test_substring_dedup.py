from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa

from starlens.llm import passages, substring_dedup, verification
from starlens.llm.queries import deduplicated_passages
from starlens.llm.substring_dedup import remove_repeated_passages
from starlens.operators import frames
from tests.llm.support import (
    DOCS,
    are_similar,
    replace_random_words,
    sort_records,
    brute_force_components_and_degrees,
    make_edge_case_documents,
    generate_text,
    shingles_of,
    tokenize,
)
from tests.support import get_physical_plan, read_records, rows


def find_short_line_spans(text: str) -> set[range]:
    """Return word spans of consecutive short lines, with and without splitting on blank lines."""
    word_counts = [len(tokenize(line)) for line in text.split("\n")]
    lines = [range(*bounds) for bounds in pairwise(accumulate(word_counts, initial=0))]
    runs = [
        list(run)
        for min_words in (0, 1)
        for is_short, run in groupby(lines, lambda line: min_words <= len(line) < 50)
        if is_short
    ]
    return {
        range(run[0].start, run[-1].stop) for run in runs if sum(map(len, run)) >= 50
    }


def find_duplicate_word_positions(texts: dict[int, str]) -> dict[int, set[int]]:
    """Find duplicate word positions by comparing all 50-word windows and all paragraph pairs."""
    removed = {doc_id: set() for doc_id in texts}
    first_doc_ids = {}
    paragraphs = []
    span_shingles = {}
    for doc_id, text in sorted(texts.items()):
        words, pos = tokenize(text), 0
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(start, start + 50))
        for line in text.split("\n"):
            if (size := len(tokenize(line))) >= 50:
                paragraphs.append(
                    (doc_id, range(pos, pos + size), shingles_of(line, 5))
                )
            pos += size
        for span in find_short_line_spans(text):
            span_shingles[doc_id, span] = {
                pos: tuple(words[pos : pos + 5]) for pos in span[:-4]
            }
            paragraphs.append((doc_id, span, set(span_shingles[doc_id, span].values())))
    components, _ = brute_force_components_and_degrees(
        [shingles for *_, shingles in paragraphs], partial(are_similar, percent=80)
    )
    for (doc_id, span, _), component in zip(paragraphs, components):
        if (doc_id, span) in span_shingles:
            seen = set().union(
                *(paragraphs[n][2] for n in component if paragraphs[n][0] < doc_id)
            )
            if shared := [
                pos
                for pos, shingle in span_shingles[doc_id, span].items()
                if shingle in seen
            ]:
                removed[doc_id].update(range(shared[0], shared[-1] + 5))
        elif paragraphs[min(component)][0] < doc_id:
            removed[doc_id].update(span)
    return removed


def assert_matches_brute_force(result, texts):
    expected = find_duplicate_word_positions(texts)
    actual = result.collect()
    assert any(expected.values()) and len(actual) == len(texts)
    for row in actual:
        words, removed = tokenize(texts[row.doc_id]), expected[row.doc_id]
        assert {
            pos for start, size in row.removed for pos in range(start, start + size)
        } == removed
        assert tokenize(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert (row.n_words, row.removed_words) == (len(words), len(removed))
        assert removed or row.text == texts[row.doc_id]


def test_sample_corpus_matches_brute_force(spark, sample_data):
    texts = {r["doc_id"]: r["text"] for r in read_records(sample_data, "documents")}
    assert_matches_brute_force(deduplicated_passages(spark, sample_data), texts)


def test_deduplicates_high_frequency_passages_and_paragraphs(
    spark, frame, as_if_crowded
):
    passage = generate_text(1, 60)
    paragraph = generate_text(2, 70)
    notice = generate_text(3, 40)
    shared = (passage, notice, f"\n{paragraph}\n")
    texts = {
        (31 * n)
        % 211: f"{generate_text(10 + n, n % 30)} {middle} {generate_text(-n, 9)}"
        for n in range(4, 200)
        for middle in [replace_random_words(shared[n % 3], n, n % 4 // 2)]
    }
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        result = remove_repeated_passages(
            frame(DOCS, list(texts.items())).repartition(3)
        )
        assert_matches_brute_force(result, texts)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_boilerplate_alone_does_not_trigger_tiled_verification(
    frame, as_if_crowded, monkeypatch
):
    monkeypatch.delattr(verification, "_tiles")
    originals = [
        f"{generate_text(1, 90)} {generate_text(10 + n, 40)}" for n in range(60)
    ]
    texts = dict(enumerate([*originals, *(f"{text} postscript" for text in originals)]))
    assert_matches_brute_force(
        remove_repeated_passages(frame(DOCS, list(texts.items()))), texts
    )


def test_removes_duplicate_passages_and_preserves_other_text(frame):
    passage = generate_text(1, 50)
    paragraph = generate_text(2, 80).split()
    short_text = generate_text(3, 49)
    near_duplicate = " ".join([*paragraph[:40], "other", *paragraph[41:]])
    original = f"{passage}\n{' '.join(paragraph)}\n{short_text}\n{passage}"
    docs = [
        (1, original),
        (2, f"Über {passage.upper().replace(' ', chr(10), 3)} danach"),
        (3, f"Title\n\n{near_duplicate}\nEnd."),
        (4, f"a {short_text} b"),
        (5, passage),
        (6, f"{generate_text(4, 20)} {passage}\nnext line"),
    ]
    assert rows(
        remove_repeated_passages(frame(DOCS, docs)).drop("removed", "n_words")
    ) == [
        (1, original, 0),
        (2, "Über danach", 50),
        (3, "Title\n\nEnd.", 80),
        (4, f"a {short_text} b", 0),
        (5, "", 50),
        (6, f"{generate_text(4, 20)}\nnext line", 50),
    ]


def test_windows_with_same_anchor_and_partial_hash_collision_are_not_duplicates(frame):
    # The final words are synthetic, chosen so the window hashes collide in their low 32 bits.
    left, right = (
        f"{generate_text(1, 49)} {last_word}" for last_word in ("w66205", "w96523")
    )
    windows = passages._hash_windows(pa.array([left, right]), 50)
    assert len(set(windows.anchors)) == len(set(windows.hashes % 2**32)) == 1
    result = remove_repeated_passages(
        frame(DOCS, [(1, left), (2, f"{right} {generate_text(2, 40)}")])
    )
    assert rows(result.select("doc_id", "removed_words")) == [(1, 0), (2, 0)]


def test_removes_near_duplicates_spanning_short_lines(frame):
    def make_wrapped_text(seed: int, sep: str, middle_word: str) -> str:
        words = generate_text(seed, 90).split()
        words[45] = middle_word
        return sep.join(" ".join(words[start : start + 30]) for start in (0, 30, 60))

    newline = "\n"
    blank_line = "\n\n"
    extra_text = generate_text(9, 40)
    docs = [(seed, make_wrapped_text(seed, newline, "old")) for seed in range(1, 6)] + [
        (11, make_wrapped_text(1, newline, "new")),
        (12, make_wrapped_text(2, "\r\n \r\n", "new")),
        (13, make_wrapped_text(3, " ", "new")),
        (
            14,
            blank_line.join(
                [extra_text, make_wrapped_text(4, newline, "new"), extra_text]
            ),
        ),
        (
            15,
            newline.join(
                ["Own title", make_wrapped_text(5, newline, "new"), "Own end."]
            ),
        ),
    ]
    result = remove_repeated_passages(frame(DOCS, docs)).filter("removed_words > 0")
    assert rows(result.select("doc_id", "text", "removed_words")) == [
        (11, "", 90),
        (12, "", 90),
        (13, "", 90),
        (14, f"{extra_text}\n\n{extra_text}", 90),
        (15, "Own title\nOwn end.", 90),
    ]


def test_large_corpus_is_split_into_paragraphs_only_once(spark, frame, monkeypatch):
    original_split = substring_dedup._split_paragraphs
    row_count = spark.sparkContext.accumulator(0)

    def split_spy(batch, min_words):
        row_count.add(len(batch))
        return original_split(batch, min_words)

    monkeypatch.setattr(substring_dedup, "_split_paragraphs", split_spy)
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    separators = (" ", "\n", "\n\n", "\r\n \r\n", " ")
    texts = {
        n: f"\n{generate_text(1, 45)}{sep}word{n} {generate_text(2, 45)}\n"
        for n, sep in enumerate(separators)
    }
    texts |= {7: "", 8: generate_text(3, 60)}
    assert_matches_brute_force(
        remove_repeated_passages(frame(DOCS, list(texts.items()))), texts
    )
    assert row_count.value == len(texts)


def test_intersection_sizes_are_exact_with_rare_and_frequent_shingles():
    membership = np.random.default_rng(0).random((300, 500)) < np.geomspace(
        0.002, 0.9, 500
    )
    expected = membership.astype(int) @ membership.T.astype(int)
    upper_triangle = np.triu(np.ones_like(expected, bool), 1)
    for left, right in (
        (slice(0, 300), slice(0, None)),
        (slice(0, 120), slice(120, None)),
    ):
        actual = verification._intersection_sizes(
            np.nonzero(membership)[1], membership.sum(axis=1), left, right
        )
        assert (actual == expected[left, right])[upper_triangle[left, right]].all()


def test_handles_edge_case_rows(frame, odd_docs):
    duplicates = [
        (20, generate_text(9, 70)),
        (21, generate_text(6, 70)),
        (21, generate_text(6, 70)),
        (22, "again " * 60),
    ]
    result = remove_repeated_passages(
        odd_docs.unionByName(frame(DOCS, duplicates), True)
    )
    assert result.columns == [*odd_docs.columns, "n_words", "removed_words", "removed"]
    unchanged = [
        (doc_id, text, 0, "own") for doc_id, text in make_edge_case_documents()
    ]
    deduplicated = [
        (20, generate_text(9, 70), 0, None),
        (21, "", 70, None),
        (21, "", 70, None),
        (22, "", 60, None),
    ]
    actual = rows(result.select("doc_id", "text", "removed_words", "cut"))
    assert actual == sort_records(unchanged + deduplicated)
    assert (
        get_physical_plan(result.filter("removed_words < n_words")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_empty_input(no_docs):
    assert rows(remove_repeated_passages(no_docs)) == []
