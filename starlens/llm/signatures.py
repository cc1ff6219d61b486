"""Signature schemes for set similarity joins: hash sets so that similar ones share a signature."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import Protocol

import numpy as np

from starlens.llm.arrays import mix64, sizes_to_offsets, sizes_to_parent_indices, ranges
from starlens.llm.texts import ShingleSets

# Within a ``band``, a set's signatures are grouped into parts. Any ``spare`` of those parts can
# be pruned and a similar set will still share a signature.
SIGNATURE_DTYPE = np.dtype(
    [
        ("signature", "i8"),
        ("part", "u4"),
        ("band", "u2"),
        ("spare", "u2"),
        ("set_key", "i8"),
    ]
)
# Clamping ``spare`` is always safe, since it only means fewer parts are pruned.
MAX_SPARE = 2**16 - 1


class SignatureScheme(Protocol):
    """Generates signatures that collide for sets with Jaccard similarity of at least ``percent``."""

    percent: int

    def sign(self, sets: ShingleSets) -> np.ndarray:
        """Return ``SIGNATURE_DTYPE`` records for the sets, which must all be non-empty."""

    def expected_signatures(self, num_sets: int, num_elements: int) -> float:
        """Estimate the signature count from the number of sets and their total element count."""


@dataclass(frozen=True)
class PartEnum:
    """Partition and enumeration (Arasu, Ganti and Kaushik, 2006). Has no false negatives.

    Set sizes are bucketed into bands wide enough that similar sets fall in the same or adjacent
    bands; both emit signatures for the larger set's band, where they differ in at most k elements.
    The domain is hashed into more than k / 2 parts, so some part differs in at most one element.
    Each part is hashed into ``cells``, and every leave-one-out combination of cells yields a
    signature, so one combination excludes the differing element.

    ``headroom`` creates more parts than required, which lets a join prune the most frequent ones.
    """

    percent: int
    cells: int = 3
    headroom: float = 1.25

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.cells >= 2 and self.headroom >= 1):
            raise ValueError(
                "need a percent from 1 to 100, two cells or more, and headroom >= 1"
            )

    def sign(self, sets: ShingleSets) -> np.ndarray:
        """Return ``SIGNATURE_DTYPE`` records, skipping sets too small to match a different set."""
        return np.concatenate(
            [records.view(np.uint8) for records in self._bands(sets)]
        ).view(SIGNATURE_DTYPE)

    def expected_signatures(self, num_sets: int, num_elements: int) -> float:
        """Estimate the signature count. A set's band upper bounds sum to about twice its size."""
        return (
            self.cells
            * self.headroom
            * (num_sets + self._distance(2 * num_elements, 2 * num_elements) / 2)
        )

    def _bands(self, sets: ShingleSets) -> Iterator[np.ndarray]:
        sizes, upper_bounds = sets.sizes, [1]
        while len(upper_bounds) < 2 or upper_bounds[-2] < sizes.max(initial=0):
            upper_bounds.append(
                max(3 * upper_bounds[-1] // 2, 100 * upper_bounds[-1] // self.percent)
                + 1
            )
        size_band = np.searchsorted(upper_bounds, sizes)
        max_match_size = 100 * sizes // self.percent
        upper_bounds = np.array(upper_bounds)
        for band, is_needed in (
            (size_band, True),
            (size_band + 1, max_match_size > upper_bounds[size_band]),
        ):
            max_distance = self._distance(
                sizes, np.minimum(max_match_size, upper_bounds[band])
            )
            min_parts = self._distance(upper_bounds[band], upper_bounds[band]) // 2 + 1
            num_parts = np.ceil(self.headroom * min_parts).astype(np.int64)
            selected = np.flatnonzero(is_needed & (max_distance > 0))
            num_prunable = num_parts - (max_distance // 2 + 1)
            yield self._enumerate(
                sets.take(selected),
                band[selected],
                num_parts[selected],
                num_prunable[selected],
            )

    def _distance(
        self, size_a: np.ndarray | int, size_b: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        return (size_a + size_b) * (100 - self.percent) // (100 + self.percent)

    def _enumerate(
        self,
        sets: ShingleSets,
        band: np.ndarray,
        num_parts: np.ndarray,
        num_prunable: np.ndarray,
    ) -> np.ndarray:
        """Enumerate each part's signatures. A cell is a hash range, hashed by summing its values."""
        num_cells = num_parts * self.cells
        cell_idx = (sets.values >> 32).view(np.int64) * np.repeat(
            num_cells, sets.sizes
        ) >> 32
        cell_hashes = np.zeros(num_cells.sum(), np.uint64)
        np.add.at(
            cell_hashes,
            cell_idx + np.repeat(sizes_to_offsets(num_cells)[:-1], sets.sizes),
            sets.values,
        )
        cell_hashes = cell_hashes.reshape(-1, self.cells)
        set_idx = sizes_to_parent_indices(num_parts)
        part_idx = ranges(0, num_parts)
        salt = mix64(band[set_idx] << 32 | part_idx)
        records = np.empty((len(part_idx), self.cells), SIGNATURE_DTYPE)
        for subset_idx, subset in enumerate(
            combinations(range(self.cells), self.cells - 1)
        ):
            subset_hash = sum(cell_hashes[:, index] for index in subset)
            records["signature"][:, subset_idx] = mix64(
                subset_hash + salt + np.uint64(subset_idx)
            )
        records["part"], records["band"] = part_idx[:, None], band[set_idx, None]
        records["spare"] = np.minimum(num_prunable, MAX_SPARE)[set_idx, None]
        records["set_key"] = sets.keys()[set_idx, None]
        return records.ravel()


@dataclass(frozen=True)
class MinHashBands:
    """MinHash LSH with banding (Broder, 1997). Each signature combines ``rows`` MinHash values."""

    percent: int
    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, percent: int, recall: float = 0.999, max_hashes: int = 160
    ) -> MinHashBands:
        """Choose the longest (most selective) bands that achieve ``recall`` at the threshold."""
        if not (0 < percent <= 100 and 0 < recall < 1):
            raise ValueError(
                "need a percent from 1 to 100, and a recall between 0 and 1"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(percent, bands, rows).recall(percent / 100) >= recall:
                    return cls(percent, bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {percent}%"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with the given similarity share a signature."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def sign(self, sets: ShingleSets) -> np.ndarray:
        """Return ``SIGNATURE_DTYPE`` records, using odd multipliers to permute the 32-bit hashes."""
        elements = (sets.values >> 32).astype(np.uint32)
        starts = sets.offsets[:-1]
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(
            np.uint32
        ) | np.uint32(1)
        records = np.zeros((len(starts), self.bands), SIGNATURE_DTYPE)
        permuted = np.empty_like(elements)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            signature = mix64(np.full(len(starts), band))
            for multiplier in band_multipliers:
                np.multiply(elements, multiplier, out=permuted)
                signature = mix64(signature ^ np.minimum.reduceat(permuted, starts))
            records["signature"][:, band], records["band"][:, band] = signature, band
        records["set_key"] = sets.keys()[:, None]
        return records.ravel()

    def expected_signatures(self, num_sets: int, num_elements: int) -> float:
        """Return the signature count, which is one per set per band."""
        return num_sets * self.bands


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filtering: each element is its own signature and part. Costlier, but more selective.

    A similar set must contain at least ``percent`` of a set's elements, so up to that minimum
    overlap minus one can be pruned.
    """

    percent: int

    def sign(self, sets: ShingleSets) -> np.ndarray:
        """Return one ``SIGNATURE_DTYPE`` record per set element."""
        records = np.zeros(len(sets.values), SIGNATURE_DTYPE)
        num_prunable = (self.percent * sets.sizes - 1) // 100
        records["signature"], records["part"] = sets.values, ranges(0, sets.sizes)
        records["spare"] = np.repeat(np.minimum(num_prunable, MAX_SPARE), sets.sizes)
        records["set_key"] = np.repeat(sets.keys(), sets.sizes)
        return records

    def expected_signatures(self, num_sets: int, num_elements: int) -> float:
        """Return the signature count, which is one per element."""
        return num_elements
