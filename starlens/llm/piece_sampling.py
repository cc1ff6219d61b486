"""Sampling of distinct SentencePiece segmentations, and decoding back to text.

Each segmentation's key is its log probability plus Gumbel noise. The k segmentations with the
highest keys form a sample without replacement (Kool, van Hoof and Welling, 2019). A* search finds
them without enumerating the rest (Maddison, Tarlow and Minka, 2014): the priority queue holds
sets of paths, and the maximum key in a set can be sampled from the set's total probability alone,
which the lattice's backward sums give exactly.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
)
from starlens.llm.piece_lattice import (
    CHUNK_SIZE,
    END,
    Lattice,
    Vocabulary,
    build_lattice,
)
from starlens.llm.texts import slice_batches, to_space_prefixed_bytes
from starlens.llm.workers import PortableBroadcast, use_small_batches

NUM_SAMPLES = 3
ALPHA = 0.5
SEGMENTATION_SCHEMA = (
    "doc_id bigint, sample int, ids array<int>, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


@dataclass
class Path:
    """A segmentation, with the probability mass of the unexplored branches at each step."""

    edges: np.ndarray
    log_probs: np.ndarray
    unexplored: np.ndarray
    explored: set[tuple[int, int]] = field(default_factory=set)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    k: int = NUM_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full ``text``, or all of them if fewer exist.

    Returns one row per ``doc_id`` and 1-based ``sample``, with the piece ``ids`` and their
    ``log_prob``; a lower ``alpha`` flattens the distribution. ``log_inclusion`` is the log
    probability of being among the ``k`` samples, for unbiased inverse probability weighting.
    ``round_trip`` indicates whether decoding the ids reproduced the text.

    Samples depend only on ``seed``, id and text, so retries and duplicate rows give identical
    results. A null id is treated like any other id. Texts are not normalized. A null or empty text
    yields one sample with no ids. Other columns are ignored, and empty input gives empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    use_small_batches(docs.sparkSession)
    broadcast_vocab = PortableBroadcast(docs.sparkSession, vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = broadcast_vocab.load()
        return (
            _encode_batch(batch, local_vocab, k, alpha)
            for batch in slice_batches(batches)
        )

    seeded_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"xxhash64(doc_id, {seed}) AS key", "text"
    )
    return seeded_df.mapInArrow(encode, SEGMENTATION_SCHEMA)


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    A null list decodes to null. Control ids and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    use_small_batches(df.sparkSession)
    broadcast_vocab = PortableBroadcast(df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_vocab.load().decode, batches)

    text = F.make_valid_utf8(decode("ids").cast("string"))
    return df.withColumn("text", F.when(F.col("ids").isNotNull(), text))


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, k: int, alpha: float
) -> pa.RecordBatch:
    """Sample segmentations for a batch, using one lattice over its deduplicated segments."""
    texts = batch["text"].cast(pa.binary()).fill_null(b"")
    seeds = batch["key"].to_numpy()
    data, offsets = to_space_prefixed_bytes(texts)
    boundaries = _segment_offsets(data, offsets, vocabulary)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    lattice = build_lattice(segments.dictionary, vocabulary, alpha)

    segment_rows = sizes_to_parent_indices(
        np.diff(np.searchsorted(boundaries, offsets))
    )
    nonempty = np.flatnonzero(np.diff(offsets)[segment_rows] > 1)
    nodes = lattice.entries[segments.indices.to_numpy()[nonempty]]
    segment_rows = segment_rows[nonempty]
    rollouts = []
    for sample_num in range(k):
        streams = (
            mix64(mix64(seeds) + np.uint64(sample_num))
            - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        )
        edge_at = _sample_rollouts(
            lattice, nodes, boundaries[nonempty], streams[segment_rows], len(data)
        )
        piece_starts = np.flatnonzero(edge_at >= 0)
        rollouts.append(
            np.split(
                edge_at.take(piece_starts), np.searchsorted(piece_starts, offsets[1:-1])
            )
        )

    samples = [
        (
            row,
            sample_num,
            path.edges,
            path.log_probs[-1],
            _log_inclusion_prob(path.log_probs[-1], threshold),
        )
        for row, (seed, *row_rollouts) in enumerate(zip(seeds.tolist(), *rollouts))
        for paths, threshold in [
            _search_top_k_paths(lattice, row_rollouts, Random(seed % 2**64))
        ]
        for sample_num, path in enumerate(paths, 1)
    ]
    rows, sample_nums, edges, log_probs, log_inclusions = map(list, zip(*samples))
    ids = to_list_array(
        lattice.piece.take(np.concatenate(edges)),
        sizes_to_offsets(list(map(len, edges))),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "sample": pa.array(sample_nums, pa.int32()),
            "ids": ids,
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(vocabulary.decode(ids), texts.take(rows)),
        }
    )


def _segment_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return offsets of independent segments, splitting between bytes that no piece can span."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins.take(
        data[:-1].astype(np.intp) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _sample_rollouts(
    lattice: Lattice,
    nodes: np.ndarray,
    positions: np.ndarray,
    streams: np.ndarray,
    num_bytes: int,
) -> np.ndarray:
    """Sample a path through each segment, following the edges that inherit their node's key.

    Picking the child with the highest perturbed key is ordinary categorical sampling, so this part
    of the search needs no priority queue. Returns the edge taken at each byte position, or -1.
    """
    edge_at, steps = np.full(num_bytes, -1), 0
    while len(nodes) and steps < CHUNK_SIZE:
        draws = _random_draws(streams, positions)
        steps = steps + 1
        edges = lattice.firsts.take(nodes)
        pending = np.flatnonzero(lattice.cumulative.take(edges) < draws)
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            pending = pending.take(
                np.flatnonzero(
                    lattice.cumulative.take(next_edges) < draws.take(pending)
                )
            )
        edge_at[positions] = edges
        nodes = lattice.target.take(edges)
        positions = positions + lattice.length.take(edges)
        active = np.flatnonzero(nodes != END)
        nodes = nodes.take(active)
        positions = positions.take(active)
        streams = streams.take(active)
    for node, position, stream in zip(nodes.tolist(), positions.tolist(), streams):
        _finish_rollout(lattice, node, position, stream, edge_at)
    return edge_at


def _finish_rollout(
    lattice: Lattice, node: int, position: int, stream: np.uint64, edge_at: np.ndarray
) -> None:
    """Finish one long segment's rollout, using the same random draws as the vectorized loop."""
    columns = lattice.firsts, lattice.cumulative, lattice.target, lattice.length
    edge_offsets, cumulative, targets, lengths = map(memoryview, columns)
    while node != END:
        start = position
        draws = _random_draws(
            stream, np.arange(position, position + CHUNK_SIZE)
        ).tolist()
        while node != END and position < start + CHUNK_SIZE:
            edge = bisect_left(
                cumulative,
                draws[position - start],
                edge_offsets[node],
                edge_offsets[node + 1],
            )
            edge_at[position] = edge
            node = targets[edge]
            position = position + lengths[edge]


def _random_draws(streams: np.ndarray | np.uint64, positions: np.ndarray) -> np.ndarray:
    return (mix64(streams + positions.view(np.uint64) * GOLDEN_GAMMA) >> 32).astype(
        np.uint32
    )


def _search_top_k_paths(
    lattice: Lattice, rollouts: list[np.ndarray], rng: Random
) -> tuple[list[Path], float]:
    """Return a text's top paths by key, at most one per rollout, and the highest remaining key.

    Each path found has one heap entry, which covers all unexplored paths that branch off it.
    """
    paths = [_build_path(lattice, rollouts[0], 0)]
    heap = []

    def enqueue_branches(path_idx: int, upper_bound: float) -> None:
        if (mass := float(paths[path_idx].unexplored.sum())) > 0:
            heapq.heappush(
                heap, (-_sample_truncated_gumbel(upper_bound, mass, rng), path_idx)
            )

    enqueue_branches(0, _sample_truncated_gumbel(math.inf, 1.0, rng))
    while heap and len(paths) < len(rollouts):
        negated_key, path_idx = heapq.heappop(heap)
        paths.append(
            _sample_branch(lattice, paths[path_idx], rollouts[len(paths)], rng)
        )
        enqueue_branches(path_idx, -negated_key)
        enqueue_branches(len(paths) - 1, -negated_key)
    return paths, -heap[0][0] if heap else -math.inf


def _build_path(lattice: Lattice, edges: np.ndarray, prefix_length: int) -> Path:
    """Build a path, excluding branches in the shared prefix, which an earlier path covers."""
    edge_log_probs = lattice.log_prob.take(edges)
    log_probs = np.zeros(len(edges) + 1)
    edge_log_probs.cumsum(out=log_probs[1:])
    unexplored = np.exp(log_probs[:-1]) * np.abs(np.expm1(edge_log_probs))
    unexplored[:prefix_length] = 0
    return Path(edges, log_probs, unexplored)


def _sample_branch(
    lattice: Lattice, path: Path, rollout: np.ndarray, rng: Random
) -> Path:
    """Sample a new branch off ``path``, following an unused rollout from the next segment on."""

    def get_out_edges(node: int) -> range:
        return range(lattice.firsts[node], lattice.firsts[node + 1])

    step = _draw(path.unexplored, rng)
    node = lattice.firsts.searchsorted(path.edges[step], side="right") - 1
    path.explored.add((step, int(path.edges[step])))
    candidates = [
        edge for edge in get_out_edges(node) if (step, edge) not in path.explored
    ]
    probs = np.exp(lattice.log_prob[candidates])
    chosen_idx = _draw(probs, rng)
    branch, probs[chosen_idx] = [candidates[chosen_idx]], 0
    path.explored.add((step, branch[0]))
    path.unexplored[step] = math.exp(path.log_probs[step]) * probs.sum()
    while (node := lattice.target[branch[-1]]) != END:
        edges = get_out_edges(node)
        branch.append(
            edges[_draw(np.exp(lattice.log_prob[edges.start : edges.stop]), rng)]
        )
    segment_idx = np.count_nonzero(lattice.target.take(path.edges[:step]) == END)
    suffix = rollout[
        (lattice.target.take(rollout) == END).nonzero()[0][segment_idx] + 1 :
    ]
    return _build_path(
        lattice, np.concatenate([path.edges[:step], branch, suffix]), step + 1
    )


def _draw(weights: np.ndarray, rng: Random) -> int:
    cumulative = weights.cumsum()
    return int(cumulative.searchsorted((1 - rng.random()) * cumulative[-1]))


def _sample_truncated_gumbel(upper_bound: float, mass: float, rng: Random) -> float:
    """Sample the maximum key of paths with total probability ``mass``, truncated at ``upper_bound``."""
    return -math.log(math.exp(-upper_bound) + rng.expovariate(1.0) / mass)


def _log_inclusion_prob(log_prob: float, threshold: float) -> float:
    """Return the log probability that a path's key exceeds ``threshold``."""
    rate = math.exp(min(log_prob - threshold, 700))
    return math.log(-math.expm1(-rate)) if rate > 1e-16 else log_prob - threshold
