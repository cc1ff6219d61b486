"""Exact Jaccard verification within candidate families, using tiled matrix multiplication.

Most families fit in one block, and therefore one tile. An oversized family is first split by prefix
filtering on the rarest shingles, which separates texts that only share boilerplate. Families that
are still oversized are partitioned into blocks of bounded size, and each tile compares two blocks.
A tile emits one row per linked set rather than one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import sizes_to_parent_indices, ranges, run_offsets
from starlens.llm.cliques import clique_links
from starlens.llm.families import find_families
from starlens.llm.signatures import PrefixFilter
from starlens.llm.stars import merge_stars
from starlens.llm.texts import Shingler, slice_batches
from starlens.operators.components import find_component_roots
from starlens.operators.joins import lookup_join
from starlens.session import get_shuffle_partitions
from starlens.sources.folders import Materializer

BLOCK_ELEMENTS = 2**19
BLOCK_SETS = 2**10
MAX_MATRIX_CELLS = 2**22
# Elements that occur in at most this fraction of a tile's sets are cheaper to count pairwise.
RARE_SHARE = 1 / 32
TILES_PER_BATCH = 256
TILE_COLUMNS = ("family", "low_block", "high_block")
LINK_COLUMNS = ("family", "set_key", "root", "links")


@dataclass(frozen=True)
class SimilarityVerifier:
    """Finds texts within a family whose shingle sets have a Jaccard similarity >= ``percent``."""

    shingle: Shingler
    percent: int
    store: Materializer

    def links(self, sets: DataFrame, count_links: bool) -> DataFrame:
        """Compare the ``text`` of each ``set_key`` with the others in its ``family``.

        Each output row maps a set to a reachable ``root``; together the rows yield the same connected
        components as the full similarity graph. With ``count_links``, a set's ``links`` sum to the
        total ``copies`` of its neighbors.
        """
        small_families, oversized = self._split_off_crowded(sets)
        if oversized is not None:
            subfamilies = find_families(
                oversized,
                oversized,
                self.shingle,
                PrefixFilter(self.percent),
                self.store,
            )
            regrouped = self.store(
                oversized.drop("family", "blocks").join(subfamilies, "set_key")
            )
            small_subfamilies, oversized = self._split_off_crowded(regrouped)
            small_families = small_families.unionByName(small_subfamilies)
        links = self._test(
            small_families.withColumns(
                dict.fromkeys(["block", *TILE_COLUMNS[1:]], F.lit(0))
            )
        )
        return (
            links
            if oversized is None
            else links.union(self._crowd_links(oversized, count_links))
        )

    def _split_off_crowded(self, sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split sets into single-block families and oversized ones with ``blocks`` (None if empty)."""
        block_counts = sets.groupBy("family").agg(
            _count_blocks(F.lit(True)).alias("blocks")
        )
        oversized = self.store(block_counts.filter("blocks > 1"))
        if oversized.isEmpty():
            return sets, None
        return tuple(
            lookup_join(sets, oversized, ["family"], how)
            for how in ("left_anti", "inner")
        )

    def _crowd_links(self, crowd: DataFrame, count_links: bool) -> DataFrame:
        """Resolve each oversized family's core in one pass, then compare only the rest with all sets.

        Counting links requires the core to be a clique. For components it only has to be connected,
        so the largest component found by comparing the family with one of its blocks is used.
        """
        in_sample = F.expr("pmod(set_key, blocks) = 0")
        if count_links:
            sample = crowd.filter(in_sample)
            clique_edges = clique_links(
                crowd, sample, self.shingle, self.percent, self.store
            )
            initial_links = core = self.store(clique_edges)
        else:
            initial_links = self._test(
                _tiles(crowd.withColumn("open", in_sample), self.store)
            )
            core = self.store(_largest_components(initial_links, self.store))
        flagged = lookup_join(
            crowd, core.selectExpr("set_key", "false AS open"), ["set_key"]
        )
        return initial_links.union(
            self._test(_tiles(flagged.fillna({"open": True}), self.store))
        )

    def _test(self, tiled: DataFrame) -> DataFrame:
        rows = tiled.select(*TILE_COLUMNS, "block", "set_key", "copies", "text")
        rows = rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *TILE_COLUMNS
        )
        verify_partition = partial(_find_links, self.shingle, self.percent)
        schema = ", ".join(f"{name} bigint" for name in LINK_COLUMNS)
        return self.store(
            rows.sortWithinPartitions(*TILE_COLUMNS, "block").mapInArrow(
                verify_partition, schema
            )
        )


def _count_blocks(condition: Column) -> Column:
    """Return the number of blocks needed for a group's sets that satisfy ``condition``."""
    block_fraction = F.greatest(
        F.col("n_shingles") / BLOCK_ELEMENTS, F.lit(1 / BLOCK_SETS)
    )
    return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0))).cast("int")


def _largest_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Return ``set_key`` and ``component`` for the members of each family's largest component."""
    members = links.select("family", "set_key").distinct()
    members = store(members.join(merge_stars(links, store), "set_key"))
    sizes = members.groupBy("family", "component").count().groupBy("family")
    largest = sizes.agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    core = lookup_join(
        members, store(largest.select("component")), ["component"], "left_semi"
    )
    return core.select("set_key", "component")


def _tiles(crowd: DataFrame, store: Materializer) -> DataFrame:
    """Replicate each set to its tiles: the block pairs with at least one block of ``open`` sets."""
    is_open = F.col("open")
    block_counts = crowd.groupBy("family").agg(
        _count_blocks(is_open).alias("opened"), _count_blocks(~is_open).alias("closed")
    )
    crowd = lookup_join(
        crowd, store(block_counts.filter("opened > 0")), ["family"], "inner"
    )
    block_sql = "if(open, 0, opened) + pmod(hash(set_key), if(open, opened, closed))"
    paired_blocks_sql = "explode(sequence(0, opened + if(open, closed, 0) - 1))"
    replicated = crowd.withColumn("block", F.expr(block_sql)).withColumn(
        "partner", F.expr(paired_blocks_sql)
    )
    return replicated.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )


def _find_links(
    shingle: Shingler, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(_rows(shingle, batches), itemgetter(0))
    tile_links = (_find_tile_links(tile, rows, percent) for tile, rows in tiles)
    while chunk := list(islice(tile_links, TILES_PER_BATCH)):
        yield pa.record_batch(list(np.hstack(chunk)), list(LINK_COLUMNS))


def _rows(shingle: Shingler, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as (tile, set key, block, copies, shingles)."""
    for batch in slice_batches(batches):
        values, offsets = shingle(batch["text"])
        yield from zip(
            zip(*(batch[name].to_pylist() for name in TILE_COLUMNS)),
            *(batch[name].to_pylist() for name in ("set_key", "block", "copies")),
            (values[start:stop] for start, stop in pairwise(offsets.tolist())),
        )


def _find_tile_links(tile: tuple, rows: Iterable[tuple], percent: int) -> np.ndarray:
    family, low_block, high_block = tile
    _, keys, blocks, copies, sets = zip(*rows)
    keys = np.array(keys)
    copies = np.array(copies)
    sizes = np.array([len(s) for s in sets])
    low = slice(0, blocks.count(low_block))
    high = slice(len(sets) - blocks.count(high_block), None)
    overlaps = _intersection_sizes(np.concatenate(sets), sizes, low, high)
    edges = np.array(
        np.nonzero(
            100 * overlaps >= percent * (sizes[low, None] + sizes[high] - overlaps)
        )
    )
    edges[1] += high.start
    edges = edges[:, edges[0] < edges[1]]
    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1]].ravel(), len(keys)
    ).astype(np.int64)
    roots = keys[find_component_roots(edges, len(keys))]
    return np.array([np.full(len(keys), family), keys, roots, link_counts])[
        :, link_counts > 0
    ]


def _intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, low: slice, high: slice
) -> np.ndarray:
    """Return the intersection size of each ``low`` set with each later ``high`` set.

    Frequent elements are counted by multiplying the binary incidence matrix by its transpose. Rare
    ones, such as edits in loose near-duplicates, would make it much wider and are counted pairwise.
    """
    order = np.argsort(values)
    set_indices = sizes_to_parent_indices(sizes)[order]
    offsets = run_offsets(values[order])
    frequencies = np.diff(offsets)
    is_frequent = frequencies > max(1, RARE_SHARE * len(sizes))
    rows = set_indices[ranges(offsets[:-1][is_frequent], frequencies[is_frequent])]
    columns = sizes_to_parent_indices(frequencies[is_frequent])
    width = np.count_nonzero(is_frequent)
    overlaps = np.zeros((len(sizes[low]), len(sizes[high])))
    step = MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, width, step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sizes), min(step, width - start)), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += incidence[low] @ incidence[high].T
    is_rare = (frequencies > 1) & ~is_frequent
    for left, right in _pairs_in_runs(
        set_indices, offsets[:-1][is_rare], frequencies[is_rare]
    ):
        in_tile = (left < low.stop) & (right >= high.start)
        np.add.at(
            overlaps.ravel(),
            (left * overlaps.shape[1] + right - high.start)[in_tile],
            1.0,
        )
    return overlaps


def _pairs_in_runs(
    set_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (min, max) pairs of set indices within each run, batched by distance in the run."""
    for distance in range(1, sizes.max(initial=0)):
        starts = starts[sizes > distance]
        sizes = sizes[sizes > distance]
        positions = ranges(starts, sizes - distance)
        left = set_indices[positions]
        right = set_indices[positions + distance]
        yield np.minimum(left, right), np.maximum(left, right)
