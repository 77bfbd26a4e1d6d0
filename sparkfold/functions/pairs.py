"""Parse text pairs such as ``400x600`` or ``0.5,1.5`` into two typed numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = {
    "int": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def split_pair(text: Column, sep: str, kind: str = "int") -> Column:
    """``struct(a, b)`` from the text before and after the first ``sep``.

    Both halves must parse completely as ``kind`` (no spaces or extra characters);
    otherwise, or without a separator, both fields are NULL.
    """
    if kind not in _NUMBER:
        raise ValueError(f"kind must be one of {sorted(_NUMBER)}")
    at = F.instr(text, sep)
    left = F.when(at > 0, F.substring_index(text, sep, 1))
    right = F.when(at > 0, text.substr(at + F.lit(len(sep)), F.length(text)))
    target = "int" if kind == "int" else "double"
    ok = left.rlike(_NUMBER[kind]) & right.rlike(_NUMBER[kind])
    a = F.when(ok, left.try_cast(target))
    b = F.when(ok, right.try_cast(target))
    both = a.isNotNull() & b.isNotNull()
    return F.struct(F.when(both, a).alias("a"), F.when(both, b).alias("b"))
