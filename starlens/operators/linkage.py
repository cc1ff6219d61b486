"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969).

The model has two agreement rates for each compared column: among true matches (m probability), and
by chance among non-matches in the same group (u probability). Their ratio is the likelihood ratio
for agreement. Both are estimated from per-block counts without enumerating pairs. Duplicate records
count once, so that large numbers of blank records do not bias the estimates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import exprs, literal, literal_list, quoted
from starlens.operators.frames import create_literal_df, union_all
from starlens.operators.joins import lookup_join
from starlens.operators.matching import (
    BLOCK_KEY_COLUMNS,
    union_sides,
    with_exact_block_keys,
    explode_near_block_keys,
    count_rows_by_side,
)
from starlens.operators.melting import melt
from starlens.operators.numbering import assign_ids
from starlens.session import run_in_parallel
from starlens.sources.folders import Materializer, materialize, scratch_space

EM_ITERATIONS = 200
# Additive smoothing: half an observation per outcome keeps every rate strictly between 0 and 1.
SMOOTHING = 0.5
ON_BOTH_SIDES = "left_rows > 0 AND right_rows > 0"
# Number of left-right pairs in a group, counting each distinct value tuple once per side.
SET_PAIRS_SQL = "double(count_if(left_rows > 0)) * count_if(right_rows > 0) AS pairs"
# Number of those pairs in which neither tuple has an exact match on the other side.
UNEQUAL_PAIRS_SQL = "double(count_if(right_rows = 0)) * count_if(left_rows = 0)"
WEIGHTS_SCHEMA = """attribute string, match_agreement double, chance_agreement double,
    agreement_weight double, disagreement_weight double"""


@dataclass(frozen=True)
class LinkageResult:
    """The one-to-one ``links`` and each column's learned ``weights`` (log2 likelihood ratios)."""

    links: DataFrame
    weights: DataFrame


@dataclass(frozen=True)
class _LinkageModel:
    """Per-column m and u probabilities, and the fraction of a group's smaller side with a true match."""

    agreement: np.ndarray
    chance: np.ndarray
    overlap: float

    def likelihood_ratios(self) -> np.ndarray:
        return _compute_pattern_probabilities(
            self.agreement
        ) / _compute_pattern_probabilities(self.chance)

    def weights(self) -> list[np.ndarray]:
        ratios = self.agreement / self.chance, (1 - self.agreement) / (1 - self.chance)
        return [self.agreement, self.chance, *np.log2(ratios)]


def link_records(
    left: DataFrame,
    right: DataFrame,
    group: str,
    compared: Sequence[str],
    id_column: str,
    min_probability: float = 0.0,
) -> LinkageResult:
    """Link records of the same ``group`` that differ in at most one of the ``compared`` columns.

    Exact matches are paired first by row number, regardless of how many duplicates there are.
    The remaining records are then linked to their best near match. Each link contains both IDs,
    the group, the ``differing`` column (null for exact matches), the ``match_weight`` in bits, and
    the match ``probability``, which accounts for group size and tied candidates. Links below
    ``min_probability`` are excluded.
    """
    spark = left.sparkSession
    columns = [group, *compared]
    records = union_sides(left, right).select(
        F.col(id_column).alias("id"), "is_left", *columns
    )
    with scratch_space(spark) as materialize_temp:
        sets = materialize_temp(count_rows_by_side(records, columns))
        blocks, group_sizes, agreement_counts = run_in_parallel(
            spark,
            partial(materialize_temp, _find_shared_blocks(sets, group, compared)),
            partial(materialize_temp, _compute_group_sizes(sets, group)),
            partial(_count_agreeing_pairs, sets, group, compared),
        )
        model = _fit_linkage_model(
            _count_pairs_per_slot(blocks, len(compared) + 1),
            agreement_counts,
            group_sizes,
        )

        # Uniform prior: a record's match, if any, is equally likely to be any record on the larger side.
        likelihood_ratio = f"array({literal_list(model.likelihood_ratios())})[slot]"
        odds = f"{likelihood_ratio} * {literal(model.overlap)} / larger"
        scored_blocks = lookup_join(
            blocks, group_sizes.drop("pairs"), [group], nulls_match=True
        ).selectExpr(
            *BLOCK_KEY_COLUMNS,
            quoted(group),
            f"get(array({literal_list(compared)}), slot) AS differing",
            f"log2({likelihood_ratio}) AS match_weight",
            f"{odds} / (1 + greatest(left_rows, right_rows) * {odds}) AS probability",
        )
        eligible_blocks = materialize_temp(
            scored_blocks.filter(f"probability >= {literal(min_probability)}")
        )

        def get_candidates(keyed_records: DataFrame) -> DataFrame:
            return materialize_temp(
                lookup_join(
                    keyed_records.select(*BLOCK_KEY_COLUMNS, "is_left", "id"),
                    eligible_blocks,
                    BLOCK_KEY_COLUMNS,
                    "inner",
                )
            )

        exact_links = materialize_temp(
            _pair_by_row_number(
                get_candidates(with_exact_block_keys(records, [*compared, group]))
            )
        )
        unlinked = explode_near_block_keys(
            _get_unlinked_records(records, exact_links), [group], compared
        )
        near_links = _find_mutual_best_matches(
            get_candidates(unlinked), materialize_temp
        )
        links = materialize(union_all([exact_links, *near_links]))
    return LinkageResult(
        links.withColumnsRenamed({"id_x": f"{id_column}_x", "id_y": f"{id_column}_y"}),
        create_literal_df(spark, zip(compared, *model.weights()), WEIGHTS_SCHEMA),
    )


def _fit_linkage_model(
    observed_counts: np.ndarray, agreement_counts: np.ndarray, group_sizes: DataFrame
) -> _LinkageModel:
    """Fit the model from pair counts per slot and agreement counts per column."""
    totals = (
        f"coalesce(sum({name}), 0)" for name in ("pairs", "unequal_pairs", "smaller")
    )
    all_pairs, unequal_pairs, max_matches = group_sizes.selectExpr(*totals).first()
    u_probs = (agreement_counts + SMOOTHING) / (all_pairs + 2 * SMOOTHING)
    # Only records without an exact match were searched for near matches.
    candidate_counts = np.append([unequal_pairs] * len(agreement_counts), all_pairs)
    m_probs, match_count = _estimate_agreement_rates(
        observed_counts, candidate_counts * _compute_pattern_probabilities(u_probs)
    )
    return _LinkageModel(
        m_probs, u_probs, overlap=min(match_count / (max_matches or 1), 1.0)
    )


def _find_shared_blocks(
    sets: DataFrame, group: str, compared: Sequence[str]
) -> DataFrame:
    """Return the blocks with records on both sides. Exact matches use slot ``len(compared)``.

    Near-match blocks count only the records remaining after exact matches are paired.
    """
    near_blocks = (
        explode_near_block_keys(
            sets.filter("left_rows <> right_rows"), [group], compared
        )
        .groupBy(*BLOCK_KEY_COLUMNS, group, "slot")
        .agg(
            F.expr("sum(greatest(left_rows - right_rows, 0)) AS left_rows"),
            F.expr("sum(greatest(right_rows - left_rows, 0)) AS right_rows"),
            F.expr(f"{UNEQUAL_PAIRS_SQL} AS pairs"),
        )
    )
    exact_blocks = with_exact_block_keys(sets, [*compared, group]).drop(*compared)
    exact_blocks = exact_blocks.selectExpr(
        "*", f"{len(compared)} AS slot", "1D AS pairs"
    )
    return near_blocks.unionByName(exact_blocks).filter(ON_BOTH_SIDES)


def _compute_group_sizes(sets: DataFrame, group: str) -> DataFrame:
    side_counts = "count_if(left_rows > 0), count_if(right_rows > 0)"
    unequal_pairs = f"{UNEQUAL_PAIRS_SQL} AS unequal_pairs"
    size_exprs = (
        f"least({side_counts}) AS smaller",
        f"greatest({side_counts}) AS larger",
    )
    return sets.groupBy(group).agg(*exprs(SET_PAIRS_SQL, unequal_pairs, *size_exprs))


def _count_agreeing_pairs(
    sets: DataFrame, group: str, compared: Sequence[str]
) -> np.ndarray:
    """Count the within-group pairs that agree on each compared column."""
    hashed = sets.withColumns({name: F.xxhash64(name) for name in [group, *compared]})
    melted = melt(hashed, compared, [group, "left_rows", "right_rows"])
    pair_counts = melted.groupBy(group, "slot", "value").agg(F.expr(SET_PAIRS_SQL))
    return _count_pairs_per_slot(pair_counts, len(compared))


def _count_pairs_per_slot(pair_counts: DataFrame, num_slots: int) -> np.ndarray:
    totals = dict(pair_counts.groupBy("slot").sum("pairs").collect())
    return np.array([totals.get(slot, 0) for slot in range(num_slots)])


def _pair_by_row_number(candidates: DataFrame) -> DataFrame:
    """Pair left and right records within each block in ID order.

    Both the numbering and the join on block key and row number distribute large blocks across tasks.
    """
    numbered = assign_ids(candidates, "id", "turn", by=[*BLOCK_KEY_COLUMNS, "is_left"])
    left = numbered.filter("is_left").withColumnRenamed("id", "id_x").drop("is_left")
    right = numbered.filter("NOT is_left").selectExpr(
        *BLOCK_KEY_COLUMNS, "turn", "id AS id_y"
    )
    pairs = left.join(right, [*BLOCK_KEY_COLUMNS, "turn"]).drop(
        *BLOCK_KEY_COLUMNS, "turn"
    )
    return pairs.select("id_x", "id_y", *pairs.drop("id_x", "id_y").columns)


def _get_unlinked_records(records: DataFrame, links: DataFrame) -> DataFrame:
    linked_ids = union_sides(
        *(links.selectExpr(f"{id_column} AS id") for id_column in ("id_x", "id_y"))
    )
    return lookup_join(records, linked_ids, ["id", "is_left"], "left_anti")


def _compute_pattern_probabilities(agreement_rates: np.ndarray) -> np.ndarray:
    """Return the probability that each column alone differs, followed by that of full agreement."""
    return agreement_rates.prod() * np.append(
        (1 - agreement_rates) / agreement_rates, 1
    )


def _estimate_agreement_rates(
    observed_counts: np.ndarray, expected_non_matches: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the m probabilities and the number of true matches by expectation-maximization."""
    m_probs = np.full(len(observed_counts) - 1, 0.95)
    match_count = observed_counts.sum() + SMOOTHING
    for _ in range(EM_ITERATIONS):
        expected_matches = match_count * _compute_pattern_probabilities(m_probs)
        posterior_counts = (
            observed_counts
            * expected_matches
            / (expected_matches + expected_non_matches)
            + SMOOTHING
        )
        m_probs = posterior_counts[-1] / (posterior_counts[-1] + posterior_counts[:-1])
        match_count = posterior_counts[-1] / m_probs.prod()
    return m_probs, float(match_count)


def _find_mutual_best_matches(
    candidates: DataFrame, materialize_temp: Materializer
) -> list[DataFrame]:
    """Iteratively accept mutual best matches and re-pair the remaining records.

    Each record has at most one candidate pair per column, so window partitions are small. Ties are
    broken by hash because, in ID order, a chain of tied pairs would resolve only one per iteration.
    """
    order_by = "probability DESC, xxhash64(id_x, id_y), id_x, id_y"
    is_mutual_best = " AND ".join(
        f"row_number() OVER (PARTITION BY {id_column} ORDER BY {order_by}) = 1"
        for id_column in ("id_x", "id_y")
    )
    accepted = []
    while not candidates.isEmpty():
        flagged_pairs = _pair_by_row_number(candidates).selectExpr(
            "*", f"{is_mutual_best} AS best"
        )
        accepted.append(materialize_temp(flagged_pairs.filter("best").drop("best")))
        unlinked = _get_unlinked_records(candidates, accepted[-1])
        shared_blocks = (
            count_rows_by_side(unlinked, BLOCK_KEY_COLUMNS)
            .filter(ON_BOTH_SIDES)
            .select(*BLOCK_KEY_COLUMNS)
        )
        candidates = materialize_temp(
            lookup_join(unlinked, shared_blocks, BLOCK_KEY_COLUMNS, "left_semi")
        )
    return accepted
