"""Chat conversations as one training string each, with the parts that count for the loss.

Everything is built from Spark's array and string functions. A turn reads
``<turn role>text</turn>``; adjacent turns of one role share the markers and are
parted by ``<next>``. Backslashes and angle brackets inside roles and texts are
escaped, so markers never occur in them and the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that markers are made of, and what stands for them inside texts.
ESCAPES = (("\\", "\\\\"), ("<", "\\l"), (">", "\\g"))
TRAINED_ROLE = "assistant"


def computed_once(value: Column) -> Column:
    """A column that the planner doesn't copy into each expression that uses it."""
    return F.explode(F.array(value))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    def brackets(part: Column) -> Column:
        for plain, code in ESCAPES[1:]:
            part = F.replace(part, F.lit(code), F.lit(plain))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), brackets), "\\")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """``conv_id``, ``segments`` and ``formatted`` for each conversation of ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    are ordered by ``turn``, missing numbers first, and equal numbers by role and
    text. Null roles and texts count as empty; repeated rows are turns of their
    own. ``segments`` lists the pieces of ``formatted`` in order; ``loss`` marks
    the texts of ``trained_role``, without any marker.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.collect_list("row").alias("rows"))
    sorted_turns = sorted_turns.select("conv_id", computed_once(F.sort_array("rows")).alias("rows"))

    def pieces(row: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("rows", i - 1)["role"] == row["role"])
        opening = F.concat(F.when(i > 0, "</turn>\n").otherwise(""), F.lit("<turn "), escaped(row["role"]), F.lit(">"))
        return F.array(
            F.struct(F.when(F.coalesce(same, F.lit(False)), "<next>").otherwise(opening).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(row["text"]).alias("text"), (row["role"] == trained_role).alias("loss")),
        )

    closing = F.array(F.struct(F.lit("</turn>\n").alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("rows", pieces)), closing)
    return sorted_turns.select("conv_id", computed_once(segments).alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""

    def of_group(group: Column) -> Column:
        head = F.substring_index(group, ">", 1)
        body = F.substr(group, F.char_length(head) + 2)
        role = unescaped(F.substr(head, F.lit(len("<turn ") + 1)))
        return F.transform(F.split(body, "<next>", -1), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    groups = F.split(formatted, "</turn>\n", -1)
    return F.flatten(F.transform(F.slice(groups, 1, F.size(groups) - 1), of_group))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, one after another."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the result back and list what it holds, one row per conversation."""
    found = F.struct(read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    back = format_conversations(turns).select("conv_id", "formatted", computed_once(found).alias("found")).select("conv_id", "formatted", "found.*")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
