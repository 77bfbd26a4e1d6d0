"""Array-column vector maths with Spark higher-order functions (JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_scalar(vec: Column, scalar: Column, fn) -> Column:
    """``transform(vec, v -> fn(v, scalar))`` with ``scalar`` evaluated once per row
    (a whole-array expression inside a lambda would be re-evaluated per element)."""
    return F.zip_with(vec, F.array_repeat(scalar, F.size(vec)), fn)


def as_double(vec: Column) -> Column:
    return F.transform(vec, lambda v: v.cast("double"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))


def l2_normalize(vec: Column) -> Column:
    """``vec / |vec|`` in double precision; NULL for a NULL or all-zero vector."""
    n = norm(vec)
    return F.when(n > 0, with_scalar(vec, n, lambda v, k: v.cast("double") / k))


def mean_of(vectors: Column) -> Column:
    """Element-wise mean of an array of equally long vectors."""
    first = F.element_at(vectors, 1)
    zero = F.array_repeat(F.lit(0.0), F.size(first))
    total = F.aggregate(vectors, zero, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    return with_scalar(total, F.size(vectors).cast("double"), lambda v, c: v / c)
