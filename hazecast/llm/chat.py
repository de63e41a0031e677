"""Multi-party dialogues as chat training examples, with built-in functions alone.

A dialogue is rendered once for every participant. That speaker's turns become the assistant's and
carry the loss; the other participants become users, told apart by name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    expr,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from hazecast.llm.joins import salted_join
from hazecast.llm.spans import exclusive_scan
from hazecast.llm.texts import text_or_empty
from hazecast.operators.ordering import number_rows
from hazecast.session import stage_with

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
_TURN_ORDER = ("turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A message is ``start``, the role, a user's `` name=...``, a line break, text and ``end``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def escape(self, text: Column) -> Column:
        """Break up markers inside ``text`` with a space, so that it can't pose as another turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        label = concat_ws(" name=", message["role"], message["name"])
        return concat(lit(self.start), label, lit("\n"))

    def render(self, message: Column) -> Column:
        return concat(
            self.header(message), message["content"], lit(self.end + self.separator)
        )


def render_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``speaker``, ``text``) for every participant.

    Returns ``conv_id``, ``part``, ``perspective`` (the speaker who is the assistant), ``messages``
    (``role``, ``name``, ``content``), their rendering as ``text``, the ``loss_spans`` of that text
    in code points, which cover the assistant's contents and end markers, and ``loss_chars``.

    A dialogue of over ``max_turns`` turns continues in further parts, so that no row or task holds
    an unbounded one; each part is rendered for all of the dialogue's participants. Later parts start
    with its prompt, without loss: the first part's system turns before any participant speaks.
    Texts are never cut.

    ``system`` is no participant and keeps its role. Turns without a speaker are spoken by the user
    ``unknown`` and carry no loss. A dialogue without participants is rendered once, with a null
    ``perspective``. A null text is empty. Turns go by number, nulls first, and ties by speaker and
    text; repeated rows stay repeated. Turns with a null ``conv_id`` are one dialogue. Other columns
    are ignored, and an empty table gives an empty result.
    """
    named = turns.select(
        "conv_id",
        "turn",
        col(speaker).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    )
    parts = _split_conversations(named, max_turns)
    views = parts.withColumn("perspective", explode_outer("participants")).select(
        "conv_id",
        "part",
        "perspective",
        transform("turns", lambda turn: _build_message(turn, template)).alias(
            "messages"
        ),
    )
    rendered = views.withColumn("pieces", transform("messages", template.render))
    masked = rendered.withColumns(
        {"text": array_join("pieces", ""), "loss_spans": _loss_spans(template)}
    )
    loss_chars = aggregate(
        "loss_spans", lit(0), lambda n, span: n + span.end - span.start
    )
    return masked.withColumn("loss_chars", loss_chars).drop("pieces")


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Each ``part`` with its ``turns`` and its dialogue's ``participants``.

    Only dialogues with several parts need to be numbered.
    """
    keyed = turns.withColumn("key", to_json(struct("conv_id")))
    counts = keyed.groupBy("key").count()
    long, seen = stage_with(
        counts.where(col("count") > max_turns), dialogues=count("*")
    )
    if not seen["dialogues"]:
        return _build_single_parts(turns)
    counted = salted_join(keyed, long, ["key"], _TURN_ORDER, long)
    is_short = col("count").isNull()
    numbered = number_rows(counted.where(~is_short), _TURN_ORDER, ["key"])
    part = expr(f"(position - 1) div {max_turns}").alias("part")
    parts = numbered.groupBy("key", "conv_id", part).agg(_collect_sorted_turns())
    framed = salted_join(
        parts, _build_shared_context(numbered, max_turns), ["key"], ["part"], long
    )
    prompted = when(col("part") > 0, concat("prompt", "turns")).otherwise(col("turns"))
    several = framed.select("conv_id", "part", prompted.alias("turns"), "participants")
    return _build_single_parts(counted.where(is_short)).unionByName(several)


def _collect_sorted_turns() -> Column:
    return array_sort(collect_list(struct(*_TURN_ORDER))).alias("turns")


def _build_single_parts(turns: DataFrame) -> DataFrame:
    participants = array_distinct(
        F.filter("turns.speaker", lambda name: name != SYSTEM_SPEAKER)
    )
    whole = turns.groupBy("conv_id").agg(_collect_sorted_turns())
    return whole.withColumns(
        {"part": lit(0).cast("bigint"), "participants": participants}
    )


def _build_shared_context(numbered: DataFrame, max_turns: int) -> DataFrame:
    """What all parts of a dialogue share: its ``participants`` and the turns of its ``prompt``."""
    position = col("position")
    named = col("speaker") != SYSTEM_SPEAKER
    placed = struct(position, struct(*_TURN_ORDER).alias("turn"))
    dialogues = numbered.groupBy("key").agg(
        collect_set(when(named, col("speaker"))).alias("participants"),
        least(F.min(when(named, position)), lit(max_turns + 1)).alias("begins"),
        collect_list(when(~named & (position <= max_turns), placed)).alias("system"),
    )
    opening = F.filter(
        array_sort("system"), lambda one: one["position"] < col("begins")
    )
    return dialogues.select("key", "participants", opening["turn"].alias("prompt"))


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == col("perspective"), "assistant")
        .when(speaker == SYSTEM_SPEAKER, SYSTEM_SPEAKER)
        .otherwise("user")
    )
    escaped = template.escape(coalesce(speaker, lit(UNKNOWN_SPEAKER)))
    name = regexp_replace(escaped, r"\s", "_")
    return struct(
        role.alias("role"),
        when(role == "user", name).alias("name"),
        template.escape(turn["text"]).alias("content"),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    def span(message: Column, offset: Column) -> Column:
        start = offset + length(template.header(message))
        end = start + length(message["content"]) + len(template.end)
        own = message["role"] == "assistant"
        return when(own, struct(start.alias("start"), end.alias("end")))

    offsets = exclusive_scan(
        transform("pieces", lambda piece: length(piece)), lambda a, b: a + b
    )
    return array_compact(zip_with("messages", offsets, span))
