"""Expressions over literal arrays and rule text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of rule text: runs of ASCII space, tab and carriage return.
# A non-breaking space is not a separator, so it leaves a non-integer token.
TOKEN_SEPARATORS = "[ \\t\\r]+"


def tokens(text: Column) -> Column:
    """Split a line on the separators, dropping empty tokens."""
    return F.filter(F.split(text, TOKEN_SEPARATORS), lambda t: t != F.lit(""))


def sort_by_feature(lits: Column) -> Column:
    """Sort literals by feature number (``abs``), ties (both signs) negative first."""
    keyed = F.transform(lits, lambda x: F.struct(F.abs(x).alias("feature"), x.alias("lit")))
    return F.transform(F.array_sort(keyed), lambda s: s["lit"])


def has_both_signs(lits: Column) -> Column:
    """True when some feature appears with both signs."""
    return F.exists(lits, lambda x: F.array_contains(lits, -x))


def negate_all(lits: Column) -> Column:
    return F.transform(lits, lambda x: -x)
