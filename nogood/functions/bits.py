"""Bit-mask encoding of profiles and rules.

A profile over features 1..n (n <= 62) is one ``bigint`` code: bit ``v-1`` set
means feature ``v`` present. A rule over the same features is a pair of masks:
``pos`` (features it requires present) and ``neg`` (features it requires
absent). A rule blocks a complete code when ``(id & pos) = pos`` and
``(id & neg) = 0``. 62 bits keep every shift and sum clear of the sign bit, so
ANSI overflow checks never fire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_MASK_FEATURES = 62


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` with a column shift count."""
    return F.call_function("shiftleft", value, bits.cast("int"))


def shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits.cast("int"))


def bit(v) -> Column:
    """``2^(v-1)`` as bigint for a feature number column or int."""
    if isinstance(v, int):
        return F.lit(1 << (v - 1)).cast("bigint")
    return shift_left(F.lit(1).cast("bigint"), v - 1)


def low_mask(level) -> Column:
    """``2^level - 1``: the bits of features 1..level."""
    if isinstance(level, int):
        return F.lit((1 << level) - 1).cast("bigint")
    return shift_left(F.lit(1).cast("bigint"), level) - F.lit(1).cast("bigint")


def mask_of(lits: Column, positive: bool) -> Column:
    """Sum of ``2^(|l|-1)`` over the literals of one sign in an ``array<int>``."""
    keep = (lambda x: x > 0) if positive else (lambda x: x < 0)
    return F.aggregate(
        F.filter(lits, keep),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseOR(bit(F.abs(x))),
    )


def blocks(id_col: Column, pos: Column, neg: Column) -> Column:
    """True when the rule (pos, neg) holds entirely in the complete code id."""
    return ((id_col.bitwiseAND(pos)) == pos) & ((id_col.bitwiseAND(neg)) == F.lit(0))


def covers(rec_pos: Column, rec_neg: Column, pos: Column, neg: Column) -> Column:
    """True when a partial record (known-present, known-absent masks) holds all
    literals of the rule (pos, neg); unknown features break nothing."""
    return (pos.bitwiseAND(F.bitwise_not(rec_pos)) == F.lit(0)) & (neg.bitwiseAND(F.bitwise_not(rec_neg)) == F.lit(0))


def decode_id(id_col: Column, var: Column) -> Column:
    """Whether feature ``var`` is present in code ``id``."""
    return shift_right(id_col, var - 1).bitwiseAND(F.lit(1)) == F.lit(1)


def each_feature(n: Column) -> Column:
    """A row for each feature ``1..n``; none for ``n`` null or below 1."""
    return F.explode(F.when(n >= 1, F.sequence(F.lit(1), n.cast("int"))))
