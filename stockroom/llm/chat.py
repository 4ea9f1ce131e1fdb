"""Chat conversations as training text that can be read back exactly.

Turns stand between control strings. A deterministic parser reads each rendered
turn again; where it doesn't find the same role and text, because the text
itself holds control strings, these are escaped and the turn is rendered anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Marks before and after the text of the two usual roles.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: Marks before the name of any other role, between name and text, and after the text.
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")
#: What is left of a control string behind its first character.
_REST = r"/?INST\]|/?s>|/?ROLE\]|TEXT\]"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE\].*?\[/ROLE\]"


def escape(text: Column) -> Column:
    """A backslash more behind the first character of every control string.

    Control strings that have backslashes there already get one too, so that
    :func:`unescape` gives back every text. The result holds no control string.
    """
    return F.regexp_replace(text, rf"([\[<])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({_REST})", "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """One turn with its marks."""
    name, middle, end = OTHER
    turn = F.concat(F.lit(name), role, F.lit(middle), text, F.lit(end))
    for known, (before, after) in MARKS.items():
        turn = F.when(role == known, F.concat(F.lit(before), text, F.lit(after))).otherwise(turn)
    return turn


def turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role``, ``text``, and
    ``mark_chars``, the length of what stands before the text."""

    def inner(turn: Column, before: str, after: str) -> Column:
        return turn.substr(F.lit(len(before) + 1), F.length(turn) - len(before) - len(after))

    def read(turn: Column) -> Column:
        name, middle, end = OTHER
        body = inner(turn, name, end)
        split = F.instr(body, middle)
        found = F.struct(unescape(body.substr(F.lit(1), split - 1)).alias("role"),
                         unescape(body.substr(split + len(middle), F.length(body))).alias("text"),
                         (split + len(name) + len(middle) - 1).cast("int").alias("mark_chars"))
        for role, (before, after) in MARKS.items():
            found = F.when(turn.startswith(before), F.struct(
                F.lit(role).alias("role"), unescape(inner(turn, before, after)).alias("text"),
                F.lit(len(before)).alias("mark_chars"))).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), read)


def format_conversations(rows: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)``, one row per conversation.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow each
    other by ``turn`` (null first), equal ones by role and text; repeated rows
    are repeated turns. A null role or text counts as empty, and rows without
    ``conv_id`` form one conversation. ``loss_spans`` are the code points
    (``start`` from 0, ``end`` exclusive) of the assistant's texts. A
    conversation has to fit in one value, as its training text does.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = rows.select("conv_id", "turn", role.alias("role"), text.alias("text")) \
        .withColumn("piece", render(F.col("role"), F.col("text"))).withColumn("again", turns(F.col("piece")))
    same = (F.size("again") == 1) & (F.col("again")[0]["role"] == F.col("role")) & (F.col("again")[0]["text"] == F.col("text"))
    pieces = plain.withColumn("piece", F.when(same, F.col("piece")).otherwise(
        render(escape(F.col("role")), escape(F.col("text")))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    opening, closing = MARKS["assistant"]
    placed = pieces.select(
        "conv_id", F.row_number().over(order).alias("at"), "piece",
        F.when(F.col("role") == "assistant", F.struct(
            (before + len(opening)).alias("start"), (before + F.length("piece") - len(closing)).alias("end"))).alias("loss"))
    return (placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "loss"))).alias("all"))
            .select("conv_id", F.array_join(F.transform("all", lambda p: p["piece"]), "").alias("formatted"),
                    F.filter(F.transform("all", lambda p: p["loss"]), lambda s: s.isNotNull()).alias("loss_spans")))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when parsed again: turns, digests, and the
    text that the loss spans cover, in order."""
    parsed = formatted.withColumn("turns", turns(F.col("formatted"))).withColumn("loss", F.array_join(F.transform(
        "loss_spans", lambda s: unescape(F.col("formatted").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                         F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                         F.length("formatted").cast("long").alias("formatted_chars"))
