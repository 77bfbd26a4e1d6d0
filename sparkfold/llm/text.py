"""Words, content keys and shared tables used by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.session import work_dir

#: White space that separates words: the ASCII blanks, which ``bytes.split()`` also uses.
BLANKS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for NULL, empty or blank texts."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(
        F.array().cast("array<string>")
    )


def content_key(text: Column) -> Column:
    """A 128-bit digest of a text (NULL counts as empty).

    Decisions that depend on the text alone are joined back by this key, so rows with
    NULL or repeated ids each get the decision of their own text.
    """
    return F.md5(F.coalesce(text, F.lit("")))


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint; the files also tell Spark the table's true size,
    which decides whether a later join may broadcast it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    An expression used inside an array function's lambda is evaluated for every element; a
    lambda variable isn't.
    """
    return F.transform(F.array(value), body)[0]


def in_blocks(values: Column) -> Column:
    """An array cut into runs of about the square root of its length; one empty run if it's empty."""

    def cut(v: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(v))), F.lit(1)).cast("int")
        last = F.greatest(F.ceil(F.size(v) / size) - 1, F.lit(0)).cast("int")
        return let(size, lambda k: F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(v, b * k + 1, k)))

    return let(values, cut)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The merged values up to each place of an array of integers, such as running sums or maxima.

    ``merge`` is associative and leaves values as they are when merged with 0. Growing an array
    copies it at each step, so blocks are merged first by themselves, then with what comes before.
    """

    def last(array: Column) -> Column:
        return F.coalesce(F.get(array, F.size(array) - 1), F.lit(0))

    def scan(array: Column) -> Column:
        nothing = F.array().cast("array<int>")
        return F.aggregate(array, nothing, lambda out, v: F.concat(out, F.array(merge(last(out), v).cast("int"))))

    def join(blocks: Column) -> Column:
        return let(
            scan(F.transform(blocks, last)),
            lambda ends: F.flatten(
                F.transform(
                    blocks,
                    lambda block, b: let(
                        F.coalesce(F.get(ends, b - 1), F.lit(0)),
                        lambda before: F.transform(block, lambda v: merge(before, v).cast("int")),
                    ),
                )
            ),
        )

    return let(F.transform(in_blocks(values), scan), join)
