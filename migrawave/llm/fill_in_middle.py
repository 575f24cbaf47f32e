"""Rearrange texts for fill-in-the-middle training.

A text is cut between its lines (or other units) into prefix, middle and suffix, and written so
that the middle comes last. The number of units gives each row its own pattern, in which counted
possessive groups take the prefix and the middle, so that one match cuts the text. Possessive groups never
go back, so a text of any number of lines is matched in one pass and without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
"""A line with its line feed, or the rest of a text after the last one."""
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the id only, so that reruns agree."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def cut(text: Column, unit: str, first: Column, second: Column) -> Column:
    """[prefix, middle, suffix] of a text that has no mark inside: `first` units, then those up to `second`."""
    times = lambda n: F.concat(F.lit(f"((?:{unit}){{"), n.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), times(first), times(second - first), F.lit(r"([\s\S]*)\z"))
    return F.split(F.regexp_replace(text, pattern, F.lit(f"$1{MIDDLE}$2{MIDDLE}$3")), MIDDLE)


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, unit: str = LINE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange `percent` of the texts, and of these `suffix_first_percent` with the suffix in front.

    Returns one row per input row: the id column, text, n (its units), form, parts (prefix, middle, suffix; null
    if plain) and output. Forms: 'psm' is prefix, suffix, middle, each behind its mark; 'spm' is suffix, prefix, middle;
    'plain' is the unchanged text. Empty texts stay plain, and so do texts that hold a mark themselves, because
    they could not be restored. A null text counts as empty, a null id as an empty one.
    """
    first, second, whether, order = draws(F.col("id"), seed)
    place = lambda draw: draw % (F.col("n") + 1)
    plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (whether % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix, middle, suffix = (F.element_at("parts", i) for i in (1, 2, 3))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = rows.withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long")).withColumn("form", form)
    bounds = F.least(place(first), place(second)), F.greatest(place(first), place(second))
    parts = F.when(F.col("form") != "plain", cut(F.col("text"), unit, *bounds))
    return counted.withColumn("parts", parts).withColumn("output", output).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    field = lambda i: F.element_at(F.split(output, MARKS), i)
    return F.when(form == "psm", F.concat(field(2), field(4), field(3))).when(form == "spm", F.concat(field(3), field(4), field(2))).otherwise(output)
