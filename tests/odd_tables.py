"""Small edge-case tables that satisfy only the key constraints.

All values are synthetic, and the raw text lines are deliberately corrupted. Each table is
skewed: one key or one group of duplicates accounts for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from starlens.schema import (
    ATTRIBUTES,
    DIMENSION_KEYS,
    DIMENSIONS,
    INT,
    CATEGORICAL_ATTRIBUTES,
    MATCH_TYPES,
    MEASURES,
)

EXTREME_IDS = [-(2**63), -5, 0, 2**31, 2**53 + 1, 2**53 + 2, 2**63 - 1]
EDGE_MEASURES = [
    "-999.99",
    "-0.01",
    "0",
    "6",
    "46",
    "46.01",
    "50",
    "50.01",
    "75",
    "101",
    "999.99",
]
LEVELS = {
    "gender": ["Male", "Female"],
    "family_income": ["Low", "Moderate", "High"],
    "distance_from_home": ["Near", "Moderate", "Far"],
    "peer_influence": ["Positive", "Some"],
    "learning_disabilities": ["No", "Yes"],
}
EDGE_LABELS = [
    "",
    " ",
    "Mlae",
    "FEMLAE",
    " Mlae",
    "None",
    "NA",
    "ÉLEVÉ",
    "高",
    "🙂",
    "～",
    "a,b",
    'x"y',
    "o'\\",
]
EDGE_NUMBERS = [
    *(
        "NA",
        "N/A",
        "NULL",
        "NaN",
        "#N/A",
        " ",
        " 7 ",
        "+7",
        "-0",
        "007",
        "2.5",
        "-2.5",
        "1.005",
    ),
    *(
        "999.994",
        "999.995",
        "-999.995",
        "2147483647.4",
        "2147483648",
        "1e2",
        ".5",
        "5.",
        "1,5",
    ),
    *("\t7", "7\n", "٧", "seven", "Infinity", "0x1F", "1 0", "--1"),
]
EDGE_LINES = [
    "",
    ",",
    '"',
    '""',
    "Hours_Studied,Attendance",
    "school;sex",
    "," * 19,
    ";" * 15,
]
START_TIMESTAMP = datetime(2025, 10, 24, 23, 59, 59, 999999)


def make_edge_case_tables(seed: int = 0, size: int = 240) -> dict[str, list[dict]]:
    """Generate the records for all input tables, keyed by table name."""
    rng = random.Random(seed)
    ids = [*EXTREME_IDS, *rng.sample(range(1, 40 * size), size)]
    students = _inject_duplicates(rng, [_random_student(rng) for _ in ids])
    referenced_ids = rng.sample(ids, len(ids) // 3) + [-7, -8]
    facts = [
        _random_fact(rng, rng.choice([*referenced_ids, None])) for _ in range(size)
    ]
    match_profiles = [_random_match_attributes(rng) for _ in range(size // 12 + 1)] + [
        {}
    ]
    return {
        "student_staging": [
            row | {"student_id": key} for key, row in zip(ids, students)
        ],
        "student_changes": _inject_duplicates(
            rng, [_random_change(rng, n, referenced_ids) for n in range(size)]
        ),
        "fact_exam": _inject_duplicates(rng, facts),
        "import_lines": _random_lines(rng, match_profiles, size),
        "course_math": [
            _random_enrolment(rng, match_profiles) | {"row_id": key}
            for key in ids[: size // 3]
        ],
        "course_language": [
            _random_enrolment(rng, match_profiles) | {"row_id": key}
            for key in ids[: size // 2]
        ],
        **{dimension.name: _members(rng, dimension) for dimension in DIMENSIONS},
    }


def _inject_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    most_complete = max(
        records, key=lambda row: sum(value is not None for value in row.values())
    )
    return [most_complete if rng.random() < 1 / 3 else row for row in records]


def _random_measure(rng: random.Random) -> Decimal | None:
    draw = rng.random()
    if draw < 0.15:
        return Decimal(rng.choice(EDGE_MEASURES)) if draw > 0.03 else None
    return Decimal(rng.randrange(0, 10000, rng.choice([1, 50]))).scaleb(-2)


def _random_label(rng: random.Random, name: str) -> str | None:
    level = rng.choice(LEVELS.get(name, ["Low", "High"]))
    variants = [
        level.upper(),
        f" {level}",
        f"{level} ",
        f"{level}\t",
        f"{level}\xa0",
        None,
        None,
    ]
    return (
        level
        if rng.random() < 0.85
        else rng.choice([*variants, rng.choice(EDGE_LABELS)])
    )


def _random_student(rng: random.Random) -> dict:
    row = {
        name: (
            _random_label(rng, name)
            if name in CATEGORICAL_ATTRIBUTES
            else _random_measure(rng)
        )
        for name in ATTRIBUTES
    }
    row["tutoring_sessions"] = rng.choice(
        [0, 1, 2] * 8 + [None, -1, 2**31 - 1, -(2**31)]
    )
    row["gender"] = rng.choice([row["gender"]] * 9 + [rng.choice(EDGE_LABELS)])
    return row | {
        "school": rng.choice(
            ["A", "A", "B", "b", " B", "", None, f"S{rng.randrange(12)}"]
        )
    }


def _random_change(rng: random.Random, change_id: int, student_ids: list[int]) -> dict:
    changed_at = START_TIMESTAMP + timedelta(
        days=rng.randrange(3), microseconds=rng.randrange(2)
    )
    delay = timedelta(hours=rng.choice([-1, 1, 24, 700]), microseconds=rng.randrange(2))
    return _random_student(rng) | {
        "change_id": change_id - 3,
        "student_id": rng.choice([student_ids[0], *rng.choices(student_ids, k=2)]),
        "change_type": rng.choice(["insert", "update", "delete", "DELETE", "delete "]),
        "changed_at": changed_at,
        "received_at": changed_at + delay,
    }


def _random_profile(rng: random.Random) -> dict:
    return _random_student(rng) | {
        "family_income": rng.choice([20000, 50000, 100000] * 4 + [None, 1]),
        "distance_from_home": rng.choice([5, 10, 20] * 4 + [None, -5]),
    }


def _random_fact(rng: random.Random, student_id: int | None) -> dict:
    foreign_keys = {
        key: rng.choice([*range(-1, 13), None, 2**63 - 1]) for key in DIMENSION_KEYS
    }
    measures = {name: _random_measure(rng) for name in MEASURES}
    return _random_profile(rng) | foreign_keys | measures | {"student_id": student_id}


def _members(rng: random.Random, dimension) -> list[dict]:
    members = [{}, {}] + [
        _random_profile(rng) for _ in range(10 * len(dimension.attributes))
    ]
    rng.shuffle(members)
    return [member | {dimension.key: key} for key, member in enumerate(members, -1)]


def _random_match_value(rng: random.Random, name: str) -> str | int | None:
    return rng.choice(
        [None, 0, 1] if MATCH_TYPES[name] == INT else [None, "", "a", "A", "a ", "a;b"]
    )


def _random_match_attributes(rng: random.Random) -> dict:
    return {name: _random_match_value(rng, name) for name in MATCH_TYPES}


def _random_enrolment(rng: random.Random, match_profiles: list[dict]) -> dict:
    record = dict(rng.choice([{}, *rng.choices(match_profiles, k=2)]))
    for name in rng.sample(list(MATCH_TYPES), rng.choice([0, 1, 1, 2])):
        record[name] = _random_match_value(rng, name)
    remark = rng.choice([None, "", 'said "no"; ' * 900])
    return record | {
        "absences": 1,
        "grade": rng.choice([None, -1, 8, 12, 20]),
        "remark": remark,
    }


def _line(rng: random.Random, values: list, separator: str) -> str:
    fields = ["NA" if value is None else str(value) for value in values]
    for position, value in enumerate(values):
        if rng.random() < 0.04:
            long_labels = [
                "é" * 10,
                "🙂" * 11,
                "x" * 50,
                "x" * 51,
                '"' * 50,
                "y" * 5000,
            ]
            fields[position] = rng.choice(
                long_labels if isinstance(value, str) else EDGE_NUMBERS
            )
    for position, text in enumerate(fields):
        if {'"', separator} & set(text) or rng.random() < 0.1:
            fields[position] = '"' + text.replace('"', '""') + '"'
    line = separator.join(fields)
    malformed = [
        line + separator,
        line + '"',
        '"' + line,
        ' "a"' + line,
        '"a"b' + line,
        line[:30],
    ]
    return line if rng.random() < 0.85 else rng.choice(malformed + EDGE_LINES)


def _random_lines(
    rng: random.Random, match_profiles: list[dict], size: int
) -> list[dict]:
    def make_student_lines(count: int) -> list[str]:
        return [
            _line(rng, [_random_student(rng)[name] for name in ATTRIBUTES], ",")
            for _ in range(count)
        ]

    def make_enrolment_lines(count: int) -> list[str]:
        columns = [*MATCH_TYPES, "absences", "grade", "remark"]
        enrolments = (_random_enrolment(rng, match_profiles) for _ in range(count))
        return [
            _line(rng, [record.get(name) for name in columns], ";")
            for record in enrolments
        ]

    first, second = make_student_lines(2)
    contents = [
        make_student_lines(size),
        [],
        [],
        [first, second],
        [first, second],
        [first, second],
    ]
    contents += [
        [second, first],
        [first, first],
        [second, second],
        [first.upper(), second],
        [""],
    ]
    files = {
        f"s{n}.csv": ("students", ["header", *texts])
        for n, texts in enumerate(contents)
    }
    files |= {
        f"{feed}.csv": (feed, make_enrolment_lines(size // 2))
        for feed in ("course_math", "course_language")
    }
    files["other.csv"] = ("teachers", make_student_lines(3))
    # Interleave lines from different files and assign sparse line IDs.
    arrival_order = [name for name, (_, texts) in files.items() for _ in texts]
    rng.shuffle(arrival_order)
    line_ids = sorted(rng.sample(range(-(2**40), 2**61), len(arrival_order)))
    line_counts, lines = dict.fromkeys(files, 0), []
    for line_id, name in zip(line_ids, arrival_order):
        (feed, texts), line_counts[name] = files[name], line_counts[name] + 1
        metadata = {"line_id": line_id, "file_name": name, "line_no": line_counts[name]}
        lines.append(
            metadata
            | {
                "feed": feed,
                "school": name[:2],
                "line_text": texts[line_counts[name] - 1],
            }
        )
    rng.shuffle(lines)
    return lines
