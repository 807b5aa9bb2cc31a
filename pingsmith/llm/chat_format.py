"""Chat conversations as training text, proven reversible by parsing it back.

The grammar, where text is anything that holds no control string::

    conversation := turn*
    turn         := "[INST] " text " [/INST]"                    a user turn
                  | "[SYS] " text " [/SYS]"                      a system turn
                  | "[ROLE] " text " [/ROLE] " text " </s>"      any other role, then its text
                  | "[ANS] " text " </s>"                        an assistant turn

Each turn is first rendered as it is and parsed; if the parser does not give back the same
role and text, its control strings are escaped with a backslash after their bracket
(``[INST]`` becomes ``[\\INST]``, ``[\\INST]`` becomes ``[\\\\INST]``), which the parser undoes.
An escaped text holds no control string, so the parser cannot mistake it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NAMES = r"/?(?:INST|SYS|ROLE|ANS)\]|/s>"
_CONTROL = rf"([\[<])(\\*)({_NAMES})"  # a control string, escaped any number of times
_ESCAPED = rf"([\[<])\\(\\*)({_NAMES})"
_TURN_END = r"(?<=\[/INST\]|\[/SYS\]|</s>)"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _render(role: Column, text: Column) -> Column:
    return (
        F.when(role == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
        .when(role == "system", F.concat(F.lit("[SYS] "), text, F.lit(" [/SYS]")))
        .when(role == "assistant", F.concat(F.lit("[ANS] "), text, F.lit(" </s>")))
        .otherwise(F.concat(F.lit("[ROLE] "), role, F.lit(" [/ROLE] "), text, F.lit(" </s>")))
    )


def _between(turn: Column, opening: str, closing: str) -> Column:
    return _unescape(F.substring(turn, F.lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing)))


def _parse_turn(turn: Column) -> Column:
    """struct(role, text) of one rendered turn."""
    named = F.substring(turn, F.lit(len("[ROLE] ") + 1), F.length(turn))
    name = F.substring_index(named, " [/ROLE] ", 1)
    rest = F.substring(named, F.length(name) + len(" [/ROLE] ") + 1, F.length(named))
    return (
        F.when(turn.startswith("[INST] "), F.struct(F.lit("user").alias("role"), _between(turn, "[INST] ", " [/INST]").alias("text")))
        .when(turn.startswith("[SYS] "), F.struct(F.lit("system").alias("role"), _between(turn, "[SYS] ", " [/SYS]").alias("text")))
        .when(turn.startswith("[ANS] "), F.struct(F.lit("assistant").alias("role"), _between(turn, "[ANS] ", " </s>").alias("text")))
        .when(turn.startswith("[ROLE] "), F.struct(_unescape(name).alias("role"), _between(rest, "", " </s>").alias("text")))
    )


def parse_chat(formatted: Column) -> Column:
    """The turns, array<struct<role, text>>, that a formatted conversation holds."""
    pieces = F.filter(F.split(formatted, _TURN_END), lambda piece: piece != "")
    return F.transform(pieces, _parse_turn)


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, loss_spans) for every conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. ``loss_spans`` lists
    the start and length, in characters of ``formatted``, of every assistant text: the loss mask.
    Turns stand in the order of ``turn`` (nulls first), then of role and text; repeated rows are
    repeated turns. A null role or text is an empty one. Rows whose conv_id is null form one
    conversation. No rows give no rows.

    Escaping is decided turn by turn before any shuffle; one shuffle by conversation then adds
    up the turns' positions and joins their texts.
    """
    source = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    plain = source.withColumn("_plain", _render(F.col("role"), F.col("text"))).withColumn("_read", parse_chat(F.col("_plain")))
    same = (F.size("_read") == 1) & (F.element_at("_read", 1) == F.struct("role", "text"))
    shown = plain.withColumn("_safe", F.coalesce(same, F.lit(False))).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when(F.col("_safe"), F.col("text")).otherwise(_escape(F.col("text"))).alias("_body"),
        F.when(F.col("_safe"), F.col("_plain")).otherwise(_render(_escape(F.col("role")), _escape(F.col("text")))).alias("_turn"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = shown.withColumn("_number", F.row_number().over(in_order)).withColumn(
        "_end", F.sum(F.length("_turn").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    start = F.col("_end") - F.length("_turn") + len("[ANS] ")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("_body").cast("long").alias("length")))
    return (
        placed.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("_number", "_turn", span.alias("_span")))).alias("_turns"))
        .select(
            "conv_id",
            F.size("_turns").cast("long").alias("n_turns"),
            F.array_join(F.col("_turns._turn"), "").alias("formatted"),
            F.array_compact(F.col("_turns._span")).alias("loss_spans"),
        )
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, read back from the formatted text and its loss mask.

    Per conversation: the number of turns that the parser finds, the SHA-256 of their roles and
    texts, and the characters and SHA-256 of everything under the loss mask, unescaped.
    """
    masked = F.transform("loss_spans", lambda s: _unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = formatted.withColumn("_turns", parse_chat(F.col("formatted"))).withColumn("_loss", F.array_join(masked, ""))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
