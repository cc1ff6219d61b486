"""SentencePiece vocabulary loading and construction of the segmentation lattice."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starlens.llm.arrays import (
    to_binary_array,
    from_binary_array,
    sizes_to_offsets,
    run_offsets,
)

WORD_BOUNDARY_MARKER = "▁"
# Sentinel target for an edge that reaches the end of its segment.
END = -1
# Processing is vectorized across segments for this many steps. Too few segments are longer for
# vectorization to pay off, so the remaining nodes are processed sequentially in chunks of this size.
CHUNK_SIZE = 2**14


class Trie(NamedTuple):
    """A double-array trie. The transition on a byte, if present, is ``base[state] + byte``."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and log probabilities indexed by piece id, plus piece lookup structures.

    ``joins`` flags each byte bigram that occurs within at least one piece.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    trie: Trie
    joins: np.ndarray

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of ids to bytes, stripping the leading space added during encoding.

        Control ids, null ids, out-of-vocabulary ids and null lists all decode to empty bytes.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.surfaces) - 1
        data, offsets = from_binary_array(
            self.surfaces.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            ),
            np.uint8,
        )
        decoded = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        stripped = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


class Lattice(NamedTuple):
    """Edges grouped by source node (CSR layout), with the group offsets in ``firsts``.

    ``log_prob`` is an edge's log probability given its source node, marginalized over all
    continuations. ``cumulative`` is the per-node cumulative probability, in units of 2**-32.
    ``entries`` holds the start node of each segment.
    """

    entries: np.ndarray
    firsts: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    target: np.ndarray
    log_prob: np.ndarray
    cumulative: np.ndarray


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a SentencePiece model. Byte fallback is required so that any text can be encoded.

    Unigram scores are already log probabilities. BPE scores are only ranks, so they are converted
    to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_path} has no byte fallback")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        i: model.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ").encode()
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    scores = np.array([model.get_score(i) for i in pieces])
    if (scores == scores.round()).all():
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        scores = -np.log(ranks * (1 / ranks).sum())
    log_probs = np.full(len(ids), scores.min())
    log_probs[list(pieces)] = scores
    joins = np.zeros(2**16, bool)
    joins[[a << 8 | b for piece in pieces.values() for a, b in pairwise(piece)]] = True
    surfaces = pieces | {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
    surfaces = pa.array([*(surfaces.get(i, b"") for i in ids), b""], pa.binary())
    return Vocabulary(
        surfaces, log_probs, np.array(byte_ids, np.int32), _build_trie(pieces), joins
    )


def build_lattice(segments: pa.Array, vocabulary: Vocabulary, alpha: float) -> Lattice:
    """Build the lattice for byte strings, weighting each piece by ``probability ** alpha``.

    Each node is a byte position. Nodes are ordered by distance from the end of their segment, so
    the backward pass is vectorized across segments, one slice of nodes at a time. Far from the
    end of a long segment, the backward sums are propagated chunk by chunk instead.
    """
    data, offsets = from_binary_array(segments, np.uint8)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    positions = np.argsort(
        remaining.astype(np.min_scalar_type(remaining.max())), kind="stable"
    )
    remaining = remaining[positions]
    node_at = np.empty(len(data) + 1, np.int32)
    node_at[positions] = np.arange(len(data))
    start_nodes = node_at[offsets[:-1]]
    node_at[offsets] = END

    edge_offsets, piece_ids, lengths = _find_edges(
        data, positions, remaining, vocabulary
    )
    degrees = np.diff(edge_offsets)
    targets = node_at.take(np.repeat(positions, degrees) + lengths)
    log_probs = (alpha * vocabulary.log_probs).take(piece_ids)
    log_sums = np.zeros(len(data) + 1)
    num_vectorized = int(np.searchsorted(remaining, CHUNK_SIZE, side="right"))
    for low, high in pairwise(run_offsets(remaining[:num_vectorized]).tolist()):
        edges = slice(edge_offsets[low], edge_offsets[high])
        starts = edge_offsets[low:high] - edge_offsets[low]
        weights = log_probs[edges] + log_sums.take(targets[edges])
        relative_weights = np.exp(
            weights - np.repeat(weights[starts], degrees[low:high])
        )
        log_sums[low:high] = weights[starts] + np.log(
            np.add.reduceat(relative_weights, starts)
        )
        log_probs[edges] = weights - np.repeat(log_sums[low:high], degrees[low:high])
    for low, high in pairwise(
        [*range(num_vectorized, len(data), CHUNK_SIZE), len(data)]
    ):
        edges = slice(edge_offsets[low], edge_offsets[high])
        base = targets[edges].min()
        log_sums[base:high] = _extend_backward_sums(
            log_sums[base:low],
            degrees[low:high],
            log_probs[edges],
            targets[edges] - base,
        )
        log_normalizers = np.repeat(log_sums[low:high], degrees[low:high])
        log_probs[edges] += log_sums.take(targets[edges]) - log_normalizers
    return Lattice(
        start_nodes,
        edge_offsets,
        piece_ids,
        lengths,
        targets,
        log_probs,
        _cumulative_probs(log_probs, edge_offsets),
    )


def _extend_backward_sums(
    known_sums: np.ndarray,
    degrees: np.ndarray,
    log_weights: np.ndarray,
    targets: np.ndarray,
) -> list[float]:
    """Extend ``known_sums`` with the backward sums of nodes whose edges target earlier nodes."""
    sums = known_sums.tolist()
    edges = zip(log_weights.tolist(), targets.tolist())
    for degree in degrees.tolist():
        weights = [weight + sums[target] for weight, target in islice(edges, degree)]
        max_weight = max(weights)
        sums.append(
            max_weight
            + math.log(sum([math.exp(weight - max_weight) for weight in weights]))
        )
    return sums


def _build_trie(pieces: dict[int, bytes]) -> Trie:
    children = defaultdict(set)
    for piece in pieces.values():
        for length, byte in enumerate(piece):
            children[piece[:length]].add(byte)
    states, bases, next_slot = {b"": 0}, {}, 256
    for prefix in sorted(children, key=len):
        base = bases[states[prefix]] = next_slot - min(children[prefix])
        states.update(
            {prefix + bytes([byte]): base + byte for byte in children[prefix]}
        )
        next_slot = base + max(children[prefix]) + 1
    trie = Trie(
        *(np.full(next_slot + 256, fill_value, np.int32) for fill_value in (0, -1, -1))
    )
    trie.base[list(bases)] = list(bases.values())
    trie.parent[list(states.values())[1:]] = [
        states[prefix[:-1]] for prefix in states if prefix
    ]
    trie.piece[[states[piece] for piece in pieces.values()]] = list(pieces)
    return trie


def _find_edges(
    data: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse the trie from all nodes at once. Characters without a piece use byte fallback."""
    trie = vocabulary.trie
    lead_bytes = data[positions]
    char_lengths = np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0]).astype(np.uint8)[
        lead_bytes
    ]
    nodes = np.arange(len(data))
    states = np.zeros(len(data), np.int32)
    matches = []
    degrees = np.zeros(len(data), np.int64)
    needs_fallback = np.ones(len(data), bool)
    while len(nodes):
        length = len(matches) + 1
        next_states = trie.base.take(states) + data[length - 1 :].take(
            positions.take(nodes)
        )
        active = np.flatnonzero(trie.parent.take(next_states) == states)
        nodes = nodes.take(active)
        states = next_states.take(active)
        pieces = trie.piece.take(states)
        terminal = np.flatnonzero(pieces >= 0)
        sources = nodes.take(terminal)
        needs_fallback[sources[char_lengths.take(sources) == length]] = False
        matches.append((sources, pieces.take(terminal), length))
        first_unfinished = np.searchsorted(
            nodes, np.searchsorted(remaining, length, side="right")
        )
        nodes = nodes[first_unfinished:]
        states = states[first_unfinished:]
    matches.insert(
        0,
        (
            np.flatnonzero(needs_fallback),
            vocabulary.byte_ids[lead_bytes[needs_fallback]],
            1,
        ),
    )
    for sources, _, _ in matches:
        degrees[sources] += 1
    edge_offsets = sizes_to_offsets(degrees)
    next_slots, (piece_ids, lengths) = edge_offsets[:-1].copy(), np.empty(
        (2, edge_offsets[-1]), np.int32
    )
    for sources, pieces, length in reversed(matches):
        slots = next_slots.take(sources)
        piece_ids[slots], lengths[slots], next_slots[sources] = (
            pieces,
            length,
            slots + 1,
        )
    return edge_offsets, piece_ids, lengths


def _cumulative_probs(log_probs: np.ndarray, edge_offsets: np.ndarray) -> np.ndarray:
    """Compute each node's CDF in fixed point, so sums are exact and independent of earlier nodes."""
    cumulative = np.empty(len(log_probs), np.uint32)
    for low in range(0, len(edge_offsets) - 1, CHUNK_SIZE):
        chunk_offsets = edge_offsets[low : low + CHUNK_SIZE + 1] - edge_offsets[low]
        edges = slice(edge_offsets[low], edge_offsets[low] + chunk_offsets[-1])
        totals = np.cumsum((np.exp(log_probs[edges]) * 2**32).astype(np.int64))
        totals -= np.repeat(
            np.append(0, totals[chunk_offsets[1:-1] - 1]), np.diff(chunk_offsets)
        )
        totals[chunk_offsets[1:] - 1] = 2**32
        cumulative[edges] = np.minimum(totals, 2**32 - 1)
    return cumulative
