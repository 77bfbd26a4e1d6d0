"""Labelled SMS lines kept as rows of (archive, member, line_no, line).

Each archive's members are already rows of a table, so "read one member of every
archive" is a filter on ``member`` that Parquet pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_CODES = {"spam": 0, "ham": 1}


def read_labeled_text(lines: DataFrame, member: str = "collection.tsv",
                      strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split the lines of ``member`` at the first tab into label and text.

    Returns ``(valid, rejects)``: valid rows carry ``line_id, archive, line_no,
    label, y, text`` with spam 0 and ham 1; rejects carry ``line_id, line, reason``
    (``no_tab`` or ``bad_label``). With ``strict`` the first reject fails the job.
    """
    rows = lines.filter(F.col("member") == member).withColumn(
        "line", F.regexp_replace("line", "\r\\z", "")
    )
    tab = F.instr("line", "\t")
    label = F.substring_index("line", "\t", 1)
    codes = F.create_map(*[F.lit(x) for kv in LABEL_CODES.items() for x in kv])
    y = F.try_element_at(codes, label)
    reason = F.when(tab == 0, F.lit("no_tab")).when(y.isNull(), F.lit("bad_label"))
    tagged = rows.select(
        "line_id", "archive", "line_no", "line",
        label.alias("label"), y.cast("int").alias("y"),
        F.expr("substr(line, instr(line, '\t') + 1)").alias("text"),
        reason.alias("reason"),
    )
    if strict:
        tagged = tagged.filter(
            F.coalesce(
                F.when(F.col("reason").isNotNull(),
                       F.raise_error(F.concat(F.lit("bad message line "), F.col("line_id").cast("string"),
                                              F.lit(": "), F.col("reason")))),
                F.lit(True),
            ).cast("boolean")
        )
    valid = tagged.filter(F.col("reason").isNull()).select(
        "line_id", "archive", "line_no", "label", "y", "text")
    rejects = tagged.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return valid, rejects
