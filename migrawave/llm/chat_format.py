r"""Write conversations as training texts that can be read back exactly.

A turn is written as `<turn>role<text>text</turn>`. Each conversation is first written as it is
and read again by the parser below. If the turns that come back differ from the source, because
a text holds control strings of its own, its fields are escaped: a control string, with any number of
backslashes behind its `<`, gets one backslash more, and reading takes one away. No bare control string is left
in a field then, so the second writing always reads back identically.

Only built-in functions are used. A conversation is one text, so its turns meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_NAMES = r"(turn>|text>|/turn>)"


def escaped(field: Column) -> Column:
    return F.regexp_replace(field, r"<(\\*)" + _NAMES, r"<$1\\$2")


def unescaped(field: Column) -> Column:
    return F.regexp_replace(field, r"<\\(\\*)" + _NAMES, "<$1$2")


def _written(turns: Column, trained_role: str) -> Column:
    """Parts of a conversation in order, each with whether the loss covers it."""
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda t: F.array(
        part(F.concat(F.lit(TURN), t["role"], F.lit(TEXT)), F.lit(False)),
        part(t["text"], unescaped(t["role"]) == trained_role),
        part(F.lit(END), F.lit(False)),
    )
    return F.flatten(F.transform(turns, parts))


def joined(parts: Column) -> Column:
    """The text that parts make up."""
    return F.array_join(parts["text"], "")


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation: [{role, text}]. What breaks the grammar comes back as null."""
    pieces = F.split(formatted, END)
    field = lambda x: F.when(~x.rlike("<" + _NAMES), unescaped(x))

    def turn(piece: Column) -> Column:
        halves = F.split(piece, TEXT, 2)
        head = F.get(halves, F.lit(0))
        role = F.when(head.startswith(TURN), field(F.substring(head, len(TURN) + 1, 2**31 - 1)))
        return F.struct(role.alias("role"), field(F.get(halves, F.lit(1))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format every conversation of a table of turns (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id and parts, an array of {text, loss}: joined in order they are the training text, and those
    with loss are what a model learns to write, the texts of `trained_role`. Turns come by number, those without
    one last; equal numbers by role and text. Repeated rows are turns of their own. Null roles and texts count as
    empty; turns without a conv_id form one conversation.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    row = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", empty("role"), empty("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    source = ordered.select("conv_id", F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = source.withColumn("parts", _written(F.col("turns"), trained_role))
    safe = F.transform("turns", lambda t: F.struct(escaped(t["role"]).alias("role"), escaped(t["text"]).alias("text")))
    identical = read_turns(joined(F.col("parts"))) == F.col("turns")
    return plain.select("conv_id", F.when(identical, F.col("parts")).otherwise(_written(safe, trained_role)).alias("parts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up what can be read back from the result: turns, text under the loss, length."""
    formatted = format_conversations(turns).withColumn("formatted", joined(F.col("parts"))).withColumn("back", read_turns(F.col("formatted")))
    learnt = F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescaped(p["text"]))
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.withColumn("learnt", F.array_join(learnt, "")).select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
