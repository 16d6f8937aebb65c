"""Documents rearranged so that a model learns to fill in their middle.

A text is a row of units, each a word with the white space before it. A regular
expression made for each row cuts it at two random units: possessive groups with exact
counts take the prefix and the middle, and the suffix is the rest, so one match finds
all three and the replacement puts them in their new order. Nothing is ever tried
twice, so texts of any length take time in proportion and no deep recursion.

All draws come from a hash of seed and id: a rerun, or a task that is repeated, gives
the same result. Null texts count as empty, null ids as the empty id. Texts that are
empty or contain a mark stay as they are. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: How each form arranges prefix (1), middle (2) and suffix (3), and how to undo it.
ORDER = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
UNDO = {"psm": (f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\\z", "$1$3$2"),
        "spm": (f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\\z", "$2$3$1")}


def draw(digest: Column, number: int) -> Column:
    """An unsigned 32-bit number from the hexadecimal digest."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``n`` units, ``form`` (plain, psm or spm), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``, the text in its new order.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of those with
    the suffix before the prefix (spm).
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    drawn = docs.select(F.col(id_column), text.alias("_text"), digest.alias("_digest"),
                        F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"))
    digest, text = F.col("_digest"), F.col("_text")
    first, second = draw(digest, 0) % (F.col("n") + 1), draw(digest, 1) % (F.col("n") + 1)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | (draw(digest, 2) % 100 >= percent) | marked, "plain")
             .when(draw(digest, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    chosen = drawn.select(id_column, "_text", "n", form.alias("form"), F.least(first, second).alias("_a"),
                          F.greatest(first, second).alias("_b"))
    cut = F.concat(F.lit(f"(?s)^((?:{UNIT}){{"), F.col("_a"), F.lit(f"}}+)((?:{UNIT}){{"), F.col("_b") - F.col("_a"),
                   F.lit(r"}+)(.*)\z"))
    order = F.when(F.col("form") == "spm", ORDER["spm"]).otherwise(ORDER["psm"])
    output = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, cut, order))
    arranged = chosen.select(id_column, "n", "form", output.alias("output"))
    at = {mark: F.locate(mark, F.col("output")) for mark in (PREFIX, SUFFIX, MIDDLE)}
    after = F.when(F.col("form") == "psm", at[SUFFIX]).when(F.col("form") == "spm", at[MIDDLE])
    prefix = after - at[PREFIX] - len(PREFIX)
    middle = F.when(F.col("form") != "plain", F.length("output") - at[MIDDLE] - len(MIDDLE) + 1)
    return arranged.select(id_column, "n", "form", prefix.cast("long").alias("prefix_chars"),
                           middle.cast("long").alias("middle_chars"), "output")


def restore(output: Column, form: Column) -> Column:
    """The text as it was before :func:`rearrange`."""
    return (F.when(form == "psm", F.regexp_replace(output, *UNDO["psm"]))
             .when(form == "spm", F.regexp_replace(output, *UNDO["spm"])).otherwise(output))
