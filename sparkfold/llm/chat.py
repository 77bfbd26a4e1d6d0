"""Render conversations in a chat template that can be read back without loss.

Each turn is written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. A text that holds such control strings itself would be read back as something else. So every
turn is read back first, and if it isn't what was written, its control strings are escaped:
``<|`` becomes ``<\\|``, and ``<\\|`` gets one more backslash, which the reader takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.text import let

START, END = "<|im_start|>", "<|im_end|>\n"
#: One rendered turn; neither part can hold an unescaped control string.
TURN = r"(?s)<\|im_start\|>((?:(?!<\|)[^\n])*+)\n((?:(?!<\|).)*+)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse(rendered: Column) -> Column:
    """The turns of a rendered text: an array of role and text."""
    return F.transform(
        F.regexp_extract_all(rendered, F.lit(TURN), 0),
        lambda turn: F.struct(
            unescape(F.regexp_extract(turn, TURN, 1)).alias("role"),
            unescape(F.regexp_extract(turn, TURN, 2)).alias("text"),
        ),
    )


def render_turn(role: Column, text: Column) -> Column:
    """One turn, escaped if the plain rendering can't be read back; line feeds in a role are blanks."""
    role = F.regexp_replace(role, "\n", " ")
    return let(
        F.struct(role.alias("role"), text.alias("text")),
        lambda turn: let(
            _render(turn["role"], turn["text"]),
            lambda plain: F.when(parse(plain) == F.array(turn), plain).otherwise(
                _render(escape(turn["role"]), escape(turn["text"]))
            ),
        ),
    )


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    ``turns`` has conv_id, turn, role and text. Turns stand in order of ``turn``, NULL first; ties
    are ordered by role and text, and repeated rows stay. NULL roles and texts count as empty.
    ``loss_spans`` holds start and end (code points, exclusive) of the texts of ``learn_from``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rendered = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), render_turn(role, text).alias("r")
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "r")))
    spans = F.array().cast("array<struct<start:int,end:int>>")

    def place(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(turn["r"])
        body = F.struct(
            (state["at"] + F.length(F.substring_index(turn["r"], "\n", 1)) + 1).cast("int").alias("start"),
            (end - len(END)).cast("int").alias("end"),
        )
        learnt = F.when(turn["role"] == learn_from, F.array(body)).otherwise(spans)
        return F.struct(end.cast("int").alias("at"), F.concat(state["spans"], learnt).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), spans.alias("spans"))
    return (
        rendered.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: t["r"]), "").alias("formatted"),
            F.aggregate("turns", start, place, lambda state: state["spans"]).alias("loss_spans"),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``turns`` and ``learnt`` (the unescaped texts of the loss spans, joined) of formatted rows."""
    learnt = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))
    )
    return formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), F.array_join(learnt, "").alias("learnt"))
