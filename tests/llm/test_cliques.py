from itertools import combinations

import numpy as np
import pytest

from starlens.llm import verification
from starlens.llm.cliques import is_in_clique
from starlens.llm.jaccard_join import link_documents
from tests.llm.support import DOCS, are_similar, replace_random_words, generate_text
from tests.support import rows


@pytest.mark.parametrize("percent", [20, 50, 75, 100])
@pytest.mark.parametrize("agreed", [0, 1, 4, 6, 8])
def test_clique_members_are_pairwise_similar(percent, agreed):
    subsets = (
        subset for size in range(1, 11) for subset in combinations(range(10), size)
    )
    clique = [
        set(s) for s in subsets if is_in_clique(np.array(s), np.arange(agreed), percent)
    ]
    assert (set(range(agreed)) in clique) == (agreed > 0)
    assert all(
        are_similar(left, right, percent) for left, right in combinations(clique, 2)
    )


def test_near_duplicate_clique_is_counted_without_tiling(
    frame, as_if_crowded, either_size, monkeypatch
):
    def tiles_spy(df, store):
        tiled_df = original_tiles(df, store)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    original_tiles = verification._tiles
    tiled_row_counts = []
    monkeypatch.setattr(verification, "_tiles", tiles_spy)
    records = [
        (n, replace_random_words(generate_text(1, 150), n % 200, 1)) for n in range(250)
    ]
    result_df = link_documents(frame(DOCS, records).repartition(3), 4, 85)
    assert rows(result_df) == [(n, 147, 0, 249) for n in range(250)]
    assert tiled_row_counts == [0]
