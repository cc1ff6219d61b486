"""Expressions for cleaning and encoding categorical labels."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.sql import Scalar, literal_list


def normalize_label(label: Column | str) -> Column:
    """Lowercase and trim a label. Tabs, non-breaking spaces and accents are preserved."""
    return F.trim(F.lower(label))


def map_label(label: Column | str, mapping: Mapping[str, Scalar]) -> Column:
    """Look up a label in ``mapping`` by exact match; return null if it is not found."""
    return F.try_element_at(
        F.expr(f"map({literal_list(chain(*mapping.items()))})"), label
    )


def repaired(label: Column | str, typos: Mapping[str, str]) -> Column:
    """Correct a label that fully matches a lowercase key in ``typos``, ignoring case."""
    return F.coalesce(map_label(F.lower(label), typos), label)


def encode_ordinal(label: Column | str, codes: Mapping[str, int]) -> Column:
    """Return a label's ordinal code, ignoring case and surrounding spaces, or null if unmapped."""
    return map_label(normalize_label(label), codes)
