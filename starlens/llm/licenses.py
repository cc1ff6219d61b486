"""Finding licence statements with ordered signature rules, in built-in functions only.

A text is tried against just the rules whose keyword it holds, which for most texts is none.
Matches that overlap are then resolved in two steps. One that lies inside another goes, so that
"general public license" does not count within "lesser general public license". Of those that
still share a word, the rule that comes first wins.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.expressions import indices_where, let
from starlens.llm.license_rules import NO_LICENSE, RULES, Rule

# Every ASCII character but the digits and the lower-case letters.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the struct ``licenses`` for each whole ``text``, in place of any column of that name.

    It holds ``n_words``; all ``matches``, as ``first_word``, ``last_word`` and the number of the
    ``rule``; the ``detections`` that remain of them, in text order, with ``label`` and
    ``confidence``; their sorted distinct ``labels``; and the highest confidence as ``score``.

    A null or empty text has no words or matches, and score 0. Rows are treated one by one, so
    repeated rows, null ids and empty tables need no care.
    """
    table = _nested_literal(
        [rule._asdict() for rule in rules],
        "array<struct<label: string, pattern: string, confidence: double>>",
    )

    def describe(words: Column, matches: Column) -> Column:
        labelled = F.transform(
            _drop_lower_priority_matches(_drop_contained_matches(matches)),
            lambda match: match.withField(
                "label", table[match["rule"]]["label"]
            ).withField("confidence", table[match["rule"]]["confidence"]),
        )
        return let(
            F.filter(labelled, lambda match: match["label"] != NO_LICENSE),
            lambda detections: F.struct(
                F.size(words).alias("n_words"),
                matches.alias("matches"),
                detections.alias("detections"),
                F.array_sort(F.array_distinct(detections["label"])).alias("labels"),
                F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias(
                    "score"
                ),
            ),
        )

    def scan(words: Column) -> Column:
        return let(
            _find_matches(words, rules, table), lambda matches: describe(words, matches)
        )

    lowered = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return docs.withColumn(
        "licenses", let(F.array_remove(F.split(lowered, SEPARATOR_PATTERN), ""), scan)
    )


def _nested_literal(value: list | dict, schema: str) -> Column:
    """A nested literal as one node of the plan."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _find_matches(words: Column, rules: Sequence[Rule], table: Column) -> Column:
    """A rule's matches are located by putting brackets round them and splitting the words again."""
    by_keyword = defaultdict(list)
    for number, rule in enumerate(rules):
        by_keyword[rule.keyword].append(number)
    gates = _nested_literal(by_keyword, "map<string, array<int>>")
    opened = F.flatten(
        F.transform(F.array_intersect(words, F.map_keys(gates)), lambda k: gates[k])
    )

    def pattern(rule: Column) -> Column:
        return F.concat(F.lit(" ("), table[rule]["pattern"], F.lit(")(?= |\\z)"))

    def locate(line: Column, rule: Column) -> Column:
        return let(
            F.split(
                F.ltrim(F.regexp_replace(line, pattern(rule), F.lit(" <$1>"))), " "
            ),
            lambda marked: F.zip_with(
                indices_where(marked, lambda word: word.startswith("<")),
                indices_where(marked, lambda word: word.endswith(">")),
                lambda first, last: F.struct(
                    first.alias("first_word"),
                    last.alias("last_word"),
                    rule.alias("rule"),
                ),
            ),
        )

    def locate_all(line: Column) -> Column:
        matching = F.filter(opened, lambda rule: F.regexp_like(line, pattern(rule)))
        return F.flatten(F.transform(matching, lambda rule: locate(line, rule)))

    return let(F.concat_ws(" ", F.lit(""), words), locate_all)


def _drop_contained_matches(matches: Column) -> Column:
    """By start, longest first, a match lies inside another if an earlier one reaches its end."""
    keyed = F.transform(
        matches, lambda m: F.struct(m["first_word"], -m["last_word"], m.alias("m"))
    )

    def outermost(ordered: Column) -> Column:
        return let(
            _running_maximum(ordered["last_word"]),
            lambda reach: F.filter(
                ordered,
                lambda match, at: (at == 0)
                | (F.get(reach, at - 1) < match["last_word"]),
            ),
        )

    return let(F.sort_array(keyed)["m"], outermost)


def _drop_lower_priority_matches(matches: Column) -> Column:
    """Each match claims its words, and goes if an earlier rule has claimed one of them."""

    def claims(match: Column, at: Column) -> Column:
        return F.transform(
            F.sequence(match["first_word"], match["last_word"]),
            lambda word: F.struct(word.alias("word"), match["rule"], at.alias("at")),
        )

    def losers(ranked: Column) -> Column:
        return F.filter(
            ranked, lambda c, at: F.get(ranked, at - 1)["word"] == c["word"]
        )["at"]

    def winners(found: Column) -> Column:
        lost = let(F.sort_array(F.flatten(F.transform(found, claims))), losers)
        kept = F.array_except(F.transform(found, lambda _, at: at), lost)
        return F.transform(kept, lambda at: found[at])

    return let(matches, winners)


def _running_maximum(values: Column) -> Column:
    """Each pass doubles how far back an element has looked."""
    steps = F.filter(
        F.lit([2**bit for bit in range(31)]), lambda step: step < F.size(values)
    )
    return F.aggregate(
        steps,
        values,
        lambda seen, step: F.transform(
            seen, lambda x, at: F.greatest(x, F.get(seen, at - step))
        ),
    )
