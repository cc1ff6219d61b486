"""Deduplicate long passages across documents, keeping the copy in the earliest document.

Paragraphs are bucketed by MinHash LSH, with bands tuned for high recall. Candidates are verified
by exact Jaccard similarity, and matches are clustered into connected components. This detects
paragraphs copied with small edits, but cannot detect passages embedded in other paragraphs, so a
second pass finds those by exact substring matching.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starlens.functions.sql import evaluate_once
from starlens.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, run_offsets
from starlens.llm.passages import find_duplicate_windows
from starlens.llm.signatures import MinHashBands
from starlens.llm.similar_texts import row_key, cluster_similar_texts
from starlens.llm.texts import slice_batches, shingle_sets, slice_by_bytes, split_words
from starlens.llm.workers import use_small_batches
from starlens.operators.frames import union_all
from starlens.operators.joins import lookup_join, bloom_lookup_join
from starlens.sources.folders import Materializer, materialize, scratch_space

MIN_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
RECALL = 0.999

PARAGRAPH_SCHEMA = "document bigint, doc_id bigint, line int, n_lines int, text string"
SPAN_TYPE = pa.struct({"first_word": pa.int64(), "words": pa.int64()})
DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_words": pa.int64(), "removed": pa.list_(SPAN_TYPE)}
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    recall: float = RECALL,
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    A paragraph has at least ``min_words`` words. It is a single line or a run of shorter lines,
    grouped both across and between blank lines. It is removed if a chain of matches with at least
    ``percent`` similarity connects it to a paragraph in an earlier document; a match exactly at
    the threshold is found with probability ``recall``. Multiline paragraphs are removed from the
    first to the last shingle shared with those earlier paragraphs, which preserves a title above
    copied text. Any sequence of ``min_words`` words is also removed if it occurs verbatim in an
    earlier document, ignoring whitespace and ASCII case.

    Returns all rows and columns, with ``text`` deduplicated. Adds or overwrites ``n_words``,
    ``removed_words`` and the ``removed`` spans, all relative to the original text. Null texts stay
    null, and texts without duplicates are preserved byte for byte. Rows that share an id, whether
    identical or not, count as one document and are not deduplicated against each other. Rows with
    a null id are excluded from matching. Empty input produces empty output.
    """
    use_small_batches(docs.sparkSession)
    keyed = docs.select(row_key().alias("unit"), F.col("doc_id").cast("bigint"), "text")
    keyed = keyed.where("doc_id IS NOT NULL")
    scheme = MinHashBands.tuned(percent, recall)
    with scratch_space(docs.sparkSession) as store:
        duplicate_windows = store(find_duplicate_windows(keyed, min_words, store))
        duplicate_paragraphs = _find_duplicate_paragraphs(
            keyed, min_words, shingle_words, scheme, store
        )
        span_cols = ("first", "stop", "line", "stretch")
        span_aggs = (F.collect_set(name).alias(name) for name in span_cols)
        spans = (
            union_all([duplicate_windows, duplicate_paragraphs])
            .groupBy("unit")
            .agg(*span_aggs)
        )
        # Merge adjacent ranges by dropping their shared boundary.
        starts = F.sort_array(F.array_except("first", "stop"))
        stops = F.sort_array(F.array_except("stop", "first"))
        word_stops = F.transform(stops, lambda window_stop: window_stop + min_words - 1)
        spans = materialize(spans.withColumns({"first": starts, "stop": word_stops}))
    df = docs.select(row_key().alias("unit"), F.struct("*").alias("row"))
    df = bloom_lookup_join(df, spans, ["unit"])
    dedup_result = F.arrow_udf(_deduplicate_texts, from_arrow_type(DEDUP_RESULT_TYPE))(
        "row.text", *span_cols
    )
    df = df.select("row", dedup_result.alias("cut")).withColumn(
        "cut", evaluate_once(F.col("cut"))
    )
    output_exprs = {
        "text": "coalesce(string(cut.text), row.text)",
        "n_words": "cut.n_words",
        "removed_words": "aggregate(cut.removed.words, 0L, (total, words) -> total + words)",
        "removed": "cut.removed",
    }
    row = F.col("row")
    for name, expr in output_exprs.items():
        row = row.withField(name, F.expr(expr))
    return df.select(row.alias("row")).select("row.*")


def _find_duplicate_paragraphs(
    docs: DataFrame,
    min_words: int,
    shingle_words: int,
    scheme: MinHashBands,
    store: Materializer,
) -> DataFrame:
    """Return paragraphs whose cluster includes an earlier document, keyed by ``unit``.

    Single-line paragraphs are reported in ``line``. Multiline paragraphs are reported in
    ``stretch`` as the first line followed by the half-open word range to remove, relative to it.
    """
    paragraphs = store(_paragraphs(docs, min_words))
    shingler = partial(shingle_sets, width=shingle_words, min_words=min_words)
    clusters = cluster_similar_texts(paragraphs, shingler, scheme, store)
    matched = store(clusters.where("class_key IS NOT NULL").distinct())
    duplicates = matched.where("component_id < doc_id")
    multiline = duplicates.where("n_lines > 1")

    members = lookup_join(
        matched, store(multiline.select("class_key").distinct()), ["class_key"], "inner"
    )
    texts = bloom_lookup_join(
        paragraphs, store(members.select("unit", "class_key")), ["unit"], "inner"
    )
    shared_shingles = find_duplicate_windows(
        store(texts), shingle_words, store, within="class_key"
    )
    bounds = F.min("first").alias("first"), (F.max("stop") + shingle_words - 1).alias(
        "stop"
    )
    multiline_spans = multiline.join(
        shared_shingles.groupBy("unit").agg(*bounds), "unit"
    )
    multiline_spans = multiline_spans.selectExpr(
        "document AS unit", "array(line, first, stop) AS stretch"
    )
    single_lines = duplicates.where("n_lines = 1").selectExpr(
        "document AS unit", "line"
    )
    return union_all([single_lines, multiline_spans])


def _paragraphs(docs: DataFrame, min_words: int) -> DataFrame:
    """Extract long lines and runs of short lines, each spanning ``n_lines`` from ``line``."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _split_paragraphs(batch, min_words)

    paragraphs = docs.mapInArrow(split_batches, PARAGRAPH_SCHEMA)
    return paragraphs.withColumn("unit", F.xxhash64("document", "line", "n_lines"))


def _split_paragraphs(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Split a batch into paragraphs. Newlines and each text's space prefix delimit the lines."""
    words = split_words(batch["text"])
    text_offsets = sizes_to_offsets(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
    )
    bounds = np.sort(np.append(text_offsets, np.flatnonzero(words.data == ord("\n"))))
    line_offsets = np.searchsorted(bounds, text_offsets)
    text_indices = sizes_to_parent_indices(np.diff(line_offsets))
    starts, stops = _paragraph_line_ranges(
        text_indices, np.searchsorted(words.starts, bounds), min_words
    )
    data = words.data.tobytes()
    row_indices = text_indices[starts]
    texts = [
        data[start + 1 : stop]
        for start, stop in zip(bounds[starts].tolist(), bounds[stops].tolist())
    ]
    return pa.record_batch(
        {
            "document": batch["unit"].take(row_indices),
            "doc_id": batch["doc_id"].take(row_indices),
            "line": (starts - line_offsets[row_indices]).astype(np.int32),
            "n_lines": (stops - starts).astype(np.int32),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )


def _paragraph_line_ranges(
    text_indices: np.ndarray, word_offsets: np.ndarray, min_words: int
) -> np.ndarray:
    """Return each paragraph's half-open line range; ``text_indices`` maps lines to texts."""
    word_counts = np.diff(word_offsets)
    is_long = word_counts >= min_words
    is_blank = word_counts == 0
    between_blanks = run_offsets(text_indices, is_long, is_blank)
    across_blanks = run_offsets(text_indices, is_long)
    nonblank_starts = between_blanks[:-1][~is_blank[between_blanks[:-1]]]
    has_inner_blank = np.diff(np.searchsorted(nonblank_starts, across_blanks)) > 1

    def find_short_runs(
        offsets: np.ndarray, mask: np.ndarray | bool = True
    ) -> np.ndarray:
        is_paragraph = (
            mask
            & ~is_long[offsets[:-1]]
            & (np.diff(word_offsets[offsets]) >= min_words)
        )
        return np.stack([offsets[:-1][is_paragraph], offsets[1:][is_paragraph]])

    long_lines = np.flatnonzero(is_long)
    return np.hstack(
        [
            [long_lines, long_lines + 1],
            find_short_runs(between_blanks),
            find_short_runs(across_blanks, has_inner_blank),
        ]
    )


def _deduplicate_texts(
    texts: pa.Array,
    firsts: pa.Array,
    stops: pa.Array,
    lines: pa.Array,
    stretches: pa.Array,
) -> pa.Array:
    """Return each deduplicated text (null if unchanged), original word count and removed spans."""
    results = [pa.array([], DEDUP_RESULT_TYPE)]
    for rows in slice_by_bytes(texts):
        words = split_words(texts[rows])
        byte_offset = 1
        records = []
        raw = texts[rows].cast(pa.binary()).fill_null(b"").to_pylist()
        removals = zip(
            *(column[rows].to_pylist() for column in (firsts, stops, lines, stretches))
        )
        for text, (low, high), text_removals in zip(
            raw, pairwise(words.offsets.tolist()), removals
        ):
            deduplicated, spans = None, []
            if any(text_removals):
                starts = words.starts[low:high] - byte_offset
                ends = words.ends[low:high] - byte_offset
                spans = _merge_spans(text, starts, *text_removals)
                deduplicated = _remove_spans(text, starts, ends, spans)
            records.append(
                (
                    deduplicated,
                    high - low,
                    [(start, stop - start) for start, stop in spans],
                )
            )
            byte_offset += len(text) + 1
        results.append(pa.array(records, DEDUP_RESULT_TYPE))
    return pa.concat_arrays(results)


def _merge_spans(
    text: bytes,
    word_starts: np.ndarray,
    firsts: list[int],
    stops: list[int],
    lines: list[int],
    stretches: list[list[int]],
) -> list[list[int]]:
    """Merge word ranges, whole lines and multiline spans into maximal disjoint word ranges."""
    newlines = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
    word_offsets = [
        0,
        *np.searchsorted(word_starts, newlines).tolist(),
        len(word_starts),
    ]
    merged = []
    paragraph_spans = [(word_offsets[line], word_offsets[line + 1]) for line in lines]
    for line, start, stop in stretches:
        paragraph_spans.append((word_offsets[line] + start, word_offsets[line] + stop))
    for start, stop in sorted([*zip(firsts, stops), *paragraph_spans]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _remove_spans(
    text: bytes, word_starts: np.ndarray, word_ends: np.ndarray, spans: list[list[int]]
) -> bytes:
    """Remove word spans. For interior spans, keep the adjacent whitespace with more newlines."""
    parts, cursor = [], 0
    for start, stop in spans:
        byte_start = word_ends[start - 1] if start else 0
        byte_stop = word_starts[stop] if stop < len(word_starts) else len(text)
        parts.append(text[cursor:byte_start])
        if start and stop < len(word_starts):
            separators = (
                text[byte_start : word_starts[start]],
                text[word_ends[stop - 1] : byte_stop],
            )
            parts.append(max(separators, key=lambda sep: sep.count(b"\n")))
        cursor = byte_stop
    return b"".join([*parts, text[cursor:]])
