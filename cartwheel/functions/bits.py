"""Bit operations whose shift amounts may be columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def shl(x, n) -> Column:
    return F.call_function("shiftleft", _c(x), _c(n))


def shr(x, n) -> Column:
    return F.call_function("shiftright", _c(x), _c(n))


def shru(x, n) -> Column:
    return F.call_function("shiftrightunsigned", _c(x), _c(n))


def band(x, y) -> Column:
    return _c(x).bitwiseAND(_c(y))
