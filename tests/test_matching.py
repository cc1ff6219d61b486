import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from starlens.operators import absence, frames
from starlens.operators.absence import not_in_subquery, with_not_in_flag
from starlens.operators.components import connected_components
from starlens.operators.linkage import link_records
from starlens.plans import courses
from starlens.schema import COURSES
from starlens.sources.store import TableStore
from tests.support import read_records, rows, stages_run, write_tables


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component, merging sets edge by edge."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("max_task_edges", [40, 10_000])
def test_connected_components_of_chains_stars_and_cycles(frame, max_task_edges):
    chain = random.Random(0).sample(range(-(10**15), 10**15), 200)
    edges = [(0, a, b) for a, b in pairwise(chain)] + [
        (0, 1, leaf) for leaf in range(2, 90)
    ]
    edges += [
        (1, 100, 101),
        (1, 101, 102),
        (1, 102, 100),
        (1, 103, 104),
        (1, 104, 103),
        (2, 105, 105),
    ]
    labels = rows(
        connected_components(
            frame("region long, a long, b long", edges), max_task_edges
        )
    )
    actual = defaultdict(set)
    for node, component in labels:
        actual[component].add(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge[1:]}, [edge[1:] for edge in edges]
    )
    assert len(labels) == len(expected)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def assert_review_groups(spark, data_dir):
    answers, ids_by_school = {}, defaultdict(list)
    for course_index, course in enumerate(COURSES):
        for record in read_records(data_dir, course):
            answers[course_index, record["row_id"]] = [
                record[name] for name in courses.ANSWER_COLUMNS
            ]
            ids_by_school[record["school"]].append((course_index, record["row_id"]))
    pairs = (pair for ids in ids_by_school.values() for pair in combinations(ids, 2))
    links = [
        (a, b)
        for a, b in pairs
        if sum(x != y for x, y in zip(answers[a], answers[b])) <= 1
    ]
    expected = [
        (
            COURSES[course_index],
            row_id,
            COURSES[min(group)[0]],
            min(group)[1],
            len(group),
        )
        for (course_index, row_id), group in find_connected_components(
            answers, links
        ).items()
    ]
    assert rows(courses.course_review_groups(spark, data_dir)) == sorted(expected)


def test_review_groups_match_brute_force_comparison(spark, sample_data):
    assert_review_groups(spark, sample_data)


def test_review_groups_on_edge_case_data(spark, odd_data, either_size):
    assert_review_groups(spark, odd_data)


def test_linkage_recovers_known_pairs_and_identifies_noisy_attribute(frame):
    rng, columns = random.Random(0), list("abcdefg")
    people = [
        [rng.randrange(8), *(rng.randrange(5) for _ in columns)] for _ in range(1500)
    ]
    left = [(n, *person) for n, person in enumerate(people) if n < 1000]
    for person in people:
        if rng.random() < 0.25:
            person[1] += 1
    right = [(n, *person) for n, person in enumerate(people) if n >= 400]
    schema = ", ".join(f"{name} int" for name in ["id", "school", *columns])
    linkage = link_records(
        frame(schema, left), frame(schema, right), "school", columns, "id", 0.4
    )

    links = linkage.links.collect()
    true_positives = sum(link.id_x == link.id_y for link in links)
    assert true_positives > 0.97 * 600
    assert true_positives > 0.97 * len(links)
    assert sum(link.probability for link in links) == pytest.approx(
        true_positives, rel=0.03
    )
    weights = {row.attribute: row for row in linkage.weights.collect()}
    assert weights["a"].match_agreement == pytest.approx(0.75, abs=0.05)
    assert all(weights[name].match_agreement > 0.97 for name in columns[1:])
    assert weights["b"].chance_agreement == pytest.approx(0.2, abs=0.01)


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "empty_data"])
def test_course_links_are_one_to_one_and_report_differing_column(spark, request, data):
    data_dir = request.getfixturevalue(data)
    math, language = (
        {r["row_id"]: r for r in read_records(data_dir, c)} for c in COURSES
    )
    links = courses.course_match_model(spark, data_dir).collect()
    assert bool(links) == bool(math)
    assert len({link.row_id_x for link in links}) == len(links)
    assert len({link.row_id_y for link in links}) == len(links)
    for link in links:
        x, y = math[link.row_id_x], language[link.row_id_y]
        assert x["school"] == y["school"] == link.school
        differing_cols = [name for name in courses.ANSWER_COLUMNS if x[name] != y[name]]
        assert (differing_cols or [None]) == [link.differing]
        assert 0 < link.probability <= 1
    for link in links:
        del math[link.row_id_x], language[link.row_id_y]
    for x, y in product(math.values(), language.values()):
        assert (
            x["school"] != y["school"]
            or sum(x[name] != y[name] for name in courses.ANSWER_COLUMNS) > 1
        )


def test_duplicates_link_one_to_one_and_remainder_gets_fuzzy_match(
    spark, sample_data, tmp_path
):
    math, language = (read_records(sample_data, course) for course in COURSES)
    record = math[0] | {"school": "twins"}
    math += [record | {"row_id": -n} for n in (1, 2, 3, 4)]
    language += [record | {"row_id": -n} for n in (11, 12, 13)] + [
        record | {"row_id": -14, "age": 99}
    ]
    data_dir = write_tables(tmp_path, course_math=math, course_language=language)
    links = rows(courses.course_match_model(spark, data_dir).filter("school = 'twins'"))
    expected_pairs = [
        (-4, -13, None),
        (-3, -12, None),
        (-2, -11, None),
        (-1, -14, "age"),
    ]
    assert [(x, y, differing) for x, y, _, differing, *_ in links] == expected_pairs
    assert [link[-1] for link in links] == pytest.approx([1 / 4] * 3 + [1], abs=0.02)
    likely_links = courses.course_match_model(spark, data_dir, min_probability=0.4)
    assert (
        likely_links.count() > 100
        and likely_links.filter("probability < 0.4").isEmpty()
    )


def test_large_block_with_all_null_attributes_is_fully_linked(spark):
    null_df = spark.range(30_000).selectExpr(
        "id", "1 AS school", "int(NULL) AS a", "int(NULL) AS b"
    )
    links = link_records(
        null_df, null_df.filter("id >= 5000"), "school", ["a", "b"], "id"
    ).links
    assert rows(links.selectExpr("count(*)", "count_if(id_y = id_x + 5000)")) == [
        (25_000, 25_000)
    ]


@pytest.mark.parametrize(
    "others", [[], [(1, 1), (2, 2)], [(1, None), (2, 2)], [(None, None)]]
)
def test_not_in_follows_sql_null_semantics(spark, frame, others):
    left = frame("a int, b int", [*product([None, 1, 2, 3], repeat=2)] * 2)
    right = frame("x int, y int", others)
    for left_cols, right_cols in ((["a", "b"], ["x", "y"]), (["b"], ["y"])):
        condition = f"({', '.join(left_cols)}) NOT IN (SELECT {', '.join(right_cols)} FROM {{right}})"
        expected = spark.sql(
            f"SELECT * FROM {{left}} WHERE {condition}", left=left, right=right
        )
        assert rows(
            not_in_subquery(left, left_cols, right.select(*right_cols))
        ) == rows(expected)


def test_rare_null_patterns_do_not_amplify_shuffle(spark, frame, monkeypatch):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    columns = list("abcdefgh")
    complete_rows = [(*[n] * 8, True) for n in range(2000)]
    null_patterns = enumerate(combinations(range(8), 3))
    incomplete_rows = [
        (*(None if i in missing else n for i in range(8)), False)
        for n, missing in null_patterns
    ]
    schema = ", ".join([*(f"{name} int" for name in columns), "is_left boolean"])
    combined_df = frame(
        schema, [*complete_rows, *incomplete_rows, (*[1999] * 8, False)]
    )
    with stages_run(spark) as stages:
        actual = Counter(
            rows(with_not_in_flag(combined_df, columns).select("is_left", "absent"))
        )
    unknown_counts = {(True, None): 56, (False, None): 56}
    assert actual == {
        (True, True): 1943,
        (True, False): 1,
        (False, False): 1,
        **unknown_counts,
    }
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2 * len(complete_rows)


def test_sparse_rows_compatible_with_all_rows_do_not_amplify_shuffle(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    columns = list("abcdef")
    complete_rows = [(n, 0, 0, 0, 0, 0, True) for n in range(2000)]
    sparse_rows = [(None, *values, False) for values in product([None, 0], repeat=5)]
    schema = ", ".join([*(f"{name} int" for name in columns), "is_left boolean"])
    with stages_run(spark) as stages:
        actual = rows(
            with_not_in_flag(
                frame(schema, complete_rows + sparse_rows), columns
            ).select("absent")
        )
    assert actual == [(None,)] * len(complete_rows + sparse_rows)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(complete_rows)


@pytest.mark.parametrize("null_share, cell_rows", [(0.05, 150), (0.6, 400)])
def test_splitting_a_group_preserves_candidate_matches(
    frame, monkeypatch, null_share, cell_rows
):
    monkeypatch.setattr(absence, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(absence, "SAMPLE_FRACTION", 1.0)
    rng, columns = random.Random(0), list("abcdef")

    def generate_values():
        return [
            None if rng.random() < null_share else rng.randrange(4) for _ in columns
        ]

    groups = [None] * 900 + [1] * 500 + [2] * 60 + [3]
    records = [(group, rng.random() < 0.5, *generate_values()) for group in groups]
    records += [(None, is_left, *[0] * 6) for is_left in (True, False)] * 500

    def evaluate_not_in(group, is_left, *values):
        candidates = {
            record[2:] for record in records if record[:2] == (group, not is_left)
        }
        if values in candidates and None not in values:
            return False
        compatible = (
            all(None in (a, b) or a == b for a, b in zip(values, other))
            for other in candidates
        )
        return None if any(compatible) else True

    schema = ", ".join(
        ["school int", "is_left boolean", *(f"{name} int" for name in columns)]
    )
    actual = rows(with_not_in_flag(frame(schema, records), columns, ["school"]))
    assert Counter(actual) == {
        (*record, evaluate_not_in(*record)): n for record, n in Counter(records).items()
    }


def test_course_merge_counts_match_written_tables(spark, odd_data, tmp_path):
    store = TableStore(spark, str(tmp_path))
    run_results = Counter(
        courses.course_files_merge(spark, odd_data, store.path).first()
        for _ in range(2)
    )
    (counts,) = run_results
    tables = [*COURSES, "rejected_course_lines", "merged_courses"]
    assert [store.read(name).count() for name in tables] == list(counts)
    assert {"school", "grade_x", "grade_y"} <= set(store.read("merged_courses").columns)
    assert courses.course_pairs(spark, store.path).count() == counts.pairs
