from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm.arrays import mix64, sizes_to_offsets
from starlens.llm.signatures import MinHashBands, PartEnum
from starlens.llm.texts import ShingleSets, shingle_sets, slice_by_bytes
from tests.llm.support import shingles_of

TEXTS = st.lists(st.none() | st.text("aAbé \n\t\x00 ", max_size=60), max_size=6)


def make_sets(*element_sets) -> ShingleSets:
    values = [np.sort(mix64(np.array(elements))) for elements in element_sets]
    return ShingleSets(np.concatenate(values), sizes_to_offsets(list(map(len, values))))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    values, offsets = shingle_sets(
        pa.array(["cut off", *texts], pa.string())[1:], width
    )
    hashed = [set(part) for part in np.split(values, offsets[1:])[:-1]]
    raw = list(map(partial(shingles_of, width=width), texts))
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in raw]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


def test_long_word_hashes_depend_on_every_byte():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert len(set(shingle_sets(pa.array(words), 1).values)) == len(words)


def test_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * 100] * 50 + [None] * 50 + ["y" * 5000, "z"])
    slices = list(slice_by_bytes(texts, 1000))
    assert [row for part in slices for row in range(102)[part]] == list(range(102))
    assert max(part.stop - part.start for part in slices) <= 16


@given(
    st.sampled_from([50, 80, 85, 95]),
    st.integers(2, 4),
    st.integers(20, 3000),
    st.floats(0, 1),
    st.integers(0, 2**40),
)
@settings(max_examples=300, deadline=None)
def test_partenum_shared_parts_exceed_spare_count_at_threshold(
    percent, cells, union_size, skew, seed
):
    distance = union_size * (100 - percent) // 100
    num_left_only = round(skew * distance)
    elements = range(seed, seed + union_size)
    sets = make_sets(
        elements[: union_size - distance + num_left_only], elements[num_left_only:]
    )
    signatures = PartEnum(percent, cells).sign(sets)
    left, right = (signatures[signatures["set_key"] == key] for key in sets.keys())
    for probe, candidate in ((left, right), (right, left)):
        shared = probe[np.isin(probe["signature"], candidate["signature"])]
        shared_by_band = (
            shared[shared["band"] == band] for band in set(shared["band"])
        )
        assert any(len(set(band["part"])) > band["spare"][0] for band in shared_by_band)


def test_partenum_signatures_rarely_collide_for_disjoint_sets():
    signatures = PartEnum(85).sign(
        make_sets(*(range(300 * n, 300 * n + 300) for n in range(200)))
    )
    assert len(set(signatures["signature"])) > 0.97 * len(signatures)


def test_tuned_bands_meet_target_recall_and_reject_dissimilar_pairs():
    scheme = MinHashBands.tuned(80, 0.999)
    assert scheme.recall(0.8) >= 0.999

    def collision_rate(overlap: int) -> float:
        num_unique = (100 - overlap) // 2
        left = make_sets(
            *(range(100 * n, 100 * n + overlap + num_unique) for n in range(4000))
        )
        right = make_sets(
            *(range(100 * n + num_unique, 100 * n + 100) for n in range(4000))
        )
        matches = scheme.sign(left)["signature"] == scheme.sign(right)["signature"]
        return matches.reshape(4000, -1).any(axis=1).mean()

    assert collision_rate(80) >= 0.997
    assert collision_rate(20) <= 0.01


@pytest.mark.parametrize(
    "make", [lambda: PartEnum(0), lambda: MinHashBands.tuned(1, 0.999)]
)
def test_rejects_invalid_parameters(make):
    with pytest.raises(ValueError):
        make()
