"""Chat conversations as training text whose turns can be read back exactly.

A turn is written ``<s>[INST]role[/INST]text</s>``. The four control strings
are the whole grammar, so the parser is one split. Every turn is written
plainly and parsed; where the parser doesn't return the source, because the
text holds a control string or looks escaped, the turn is written escaped. An
escape is one backslash after a control string's first character, and parsing
removes one, so it can always be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"</?s>|\[/?INST\]"
_PLAIN = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
PIECES = 4


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<s>[INST]"), role, F.lit("[/INST]"), text, F.lit("</s>"))


def parsed(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of formatted text; NULL if it doesn't follow the grammar.

    A turn is four control strings, so a split leaves four pieces for each: two
    empty ones, the role and the text; what follows the last is empty.
    """

    def turns(pieces: Column) -> Column:
        n = F.floor(F.size(pieces) / PIECES).cast("int")
        turn = lambda i: F.struct(unescaped(F.get(pieces, i * PIECES + 2)).alias("role"), unescaped(F.get(pieces, i * PIECES + 3)).alias("text"))
        return F.when(F.size(pieces) % PIECES == 1, F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), turn)).otherwise(F.array()))

    return F.transform(F.array(F.split(formatted, CONTROL)), turns)[0]


def formatted_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Format each conversation, and mark the text that a model should learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.
    Rows of one conversation with the same turn number are ordered by role,
    then text, NULL first; repeated rows are repeated turns. A NULL role or text is empty.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: zero-based ``start`` and
    ``length``, in characters of ``formatted``, of each text by ``learn_from``.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = F.coalesce(parsed(rendered(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text")), F.lit(False))
    safe = plain.select("conv_id", "turn", F.col("role").alias("by"), "text", F.when(same, F.struct("role", F.col("text").alias("body"))).otherwise(F.struct(escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("body"))).alias("safe"))
    order = Window.partitionBy("conv_id").orderBy("turn", "by", "text")
    written = safe.select("conv_id", "by", F.row_number().over(order).alias("place"), F.col("safe.body").alias("body"), rendered(F.col("safe.role"), F.col("safe.body")).alias("written"))
    ends = F.sum(F.char_length("written")).over(Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    span = F.struct((ends - F.char_length("body") - len("</s>")).alias("start"), F.char_length("body").alias("length"))
    placed = written.select("conv_id", F.struct("place", "written", F.when(F.col("by") == learn_from, span).alias("span")).alias("turn"))
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return grouped.select("conv_id", F.array_join("turns.written", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def masked_text(formatted: Column | str, spans: Column | str) -> Column:
    """All text under the loss mask, as it was before formatting."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"]))), "")
