"""Chat logs as training texts: events folded into final messages, then rendered.

An event log holds ``conv_id``, ``seq`` (its order in the conversation), ``kind``,
``message``, ``role`` and ``text``:

* ``open`` starts a message with a role and perhaps some text;
* ``delta`` adds text to it, as streamed answers arrive;
* ``edit`` replaces all that it said before;
* ``regenerate`` empties it too, and discards every message opened after it so far.

A conversation is rendered as ``<|start|>role<|message|>text<|end|>`` for each message.
Control strings inside roles and texts get a backslash after their first character, so
that none of them counts, and lose it again when the text is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TRAINED_ROLE = "assistant"

# What starts a control string, here or in other common chat templates: <|, <s>, </s>, [INST], [/INST].
_CONTROL_START = r"([<\[])"
_CONTROL_REST = r"(?=\\*(?:\||/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    """Break up control strings; those already broken up get one more backslash."""
    return F.regexp_replace(text, _CONTROL_START + _CONTROL_REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_START + r"\\" + _CONTROL_REST, "$1")


def rebuild_messages(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: ``conv_id, place, role, text``.

    ``place`` is the ``seq`` at which a message was opened. Events delivered twice
    count once. Null texts and roles are empty. Events without a conversation,
    message, sequence number or known kind, and those of messages never opened, are
    ignored. Columns beyond the six are not read.

    Events are first folded by message, so that a long conversation is spread over
    tasks; only its finished messages meet in one.
    """
    at = lambda *kinds: F.when(F.col("kind").isin(*kinds), F.col("seq"))
    opening = F.when(F.col("kind") == "open", F.struct("seq", F.coalesce("role", F.lit("")).alias("role")))
    said = F.when(F.col("kind").isin("open", "delta", "edit"), F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))
    last_part = F.filter("said", lambda part: part["seq"] >= F.col("emptied"))
    messages = (
        events.dropna(subset=["conv_id", "message", "seq"])
        .groupBy("conv_id", "message")
        .agg(
            F.min(opening).alias("opening"),
            F.max(at("open", "edit", "regenerate")).alias("emptied"),
            F.max(at("regenerate")).alias("regenerated"),
            F.collect_set(said).alias("said"),
        )
        .where("opening IS NOT NULL")
        .select(
            "conv_id",
            F.col("opening.seq").alias("place"),
            "opening.role",
            F.array_join(F.transform(F.sort_array(last_part), lambda part: part["text"]), "").alias("text"),
            "regenerated",
        )
    )
    earlier = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    discarded = F.coalesce(F.max("regenerated").over(earlier) > F.col("place"), F.lit(False))
    return messages.withColumn("discarded", discarded).where("NOT discarded").select("conv_id", "place", "role", "text")


def render_chats(messages: DataFrame) -> DataFrame:
    """Each conversation as ``segments`` of text, each with whether the model is
    ``trained`` on it: only what the assistant said is.

    Messages follow each other by ``place``, then role and text. The segments joined
    are the formatted conversation.
    """
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    no = F.lit(False)

    def turn(message: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(START), escape(message["role"]), F.lit(MESSAGE)), no),
            segment(escape(message["text"]), message["role"] == TRAINED_ROLE),
            segment(F.lit(END), no),
        )

    in_order = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    return messages.groupBy("conv_id").agg(in_order.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", turn)).alias("segments")
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """What the model is trained on, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each message of a formatted conversation."""
    literal = lambda mark: mark.replace("|", r"\|")

    def read(turn: Column) -> Column:
        parts = F.split(turn, literal(MESSAGE), 2)
        role = F.substring(parts[0], len(START) + 1, 1 << 30)
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(F.filter(F.split(formatted, literal(END)), lambda turn: turn != ""), read)
