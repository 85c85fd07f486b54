"""Format conversations for training, with round-trip validation. Uses no Python UDFs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.llm.chat_parts import TURN_ORDER, split_conversations
from cairnway.llm.chat_template import ChatTemplate, Escaping
from cairnway.llm.texts import whole_text

_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as texts that parse back to the same turns.

    Each turn uses the lowest escaping level at which it round-trips through rendering and parsing.
    Each assembled text is then validated the same way; the job fails if the template cannot
    represent a turn. Output columns:

    - ``conv_id``, ``part`` and ``n_parts``: each part holds up to ``turns_per_part`` consecutive
      turns, so an oversized conversation is distributed across tasks. Others have only part 0.
    - ``text``, ``n_turns``, and ``n_escaped``, the number of turns that needed escaping.
    - ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of the content of
      each turn whose role is in ``loss_roles``.

    A null role or text is treated as an empty string. Ties on turn number are ordered by role, then
    text, and duplicate rows are kept as separate turns. Null turn numbers sort first. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored; empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    source_df = turns.select(
        "conv_id", "turn", *(whole_text(c).alias(c) for c in ("role", "text"))
    )
    turn_struct = F.struct(
        *TURN_ORDER, _min_escaping_level(template).alias("level"), "copies"
    )
    repeated_turns = F.transform(
        F.sort_array(F.collect_list(turn_struct)),
        lambda turn: F.array_repeat(turn, turn.copies),
    )
    by_part = split_conversations(source_df, turns_per_part).groupBy(
        "conv_id", "part", "n_parts"
    )
    rendered = F.transform(
        "turns", lambda turn: _render_turn(template, turn, loss_roles)
    )
    texts = F.transform(
        "rendered", lambda turn: F.concat(turn.opener, turn.content, turn.closer)
    )
    expected = F.transform("turns", lambda turn: _turn(turn.role, turn.text))
    validated_text = F.when(
        template.parse(F.col("text")) == expected, F.col("text")
    ).otherwise(_round_trip_error())
    return (
        by_part.agg(F.flatten(repeated_turns).alias("turns"))
        .withColumn("rendered", rendered)
        .withColumn("text", F.concat(F.lit(template.begin), F.array_join(texts, "")))
        .select(
            "conv_id",
            "part",
            "n_parts",
            validated_text.alias("text"),
            F.size("turns").alias("n_turns"),
            F.size(F.array_remove("turns.level", Escaping.NOTHING.value)).alias(
                "n_escaped"
            ),
            _loss_spans(F.col("rendered"), len(template.begin)).alias("loss_spans"),
        )
    )


def loss_texts(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each loss span in a formatted conversation."""
    return F.transform(
        spans, lambda span: template.unescape(text.substr(span.start + 1, span.length))
    )


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _min_escaping_level(template: ChatTemplate) -> Column:
    """Return the lowest escaping level at which a turn round-trips, skipping higher levels."""
    role, text = F.col("role"), F.col("text")

    def try_level(level: Escaping) -> Column:
        opener, closer = template.frame(role, level)
        rendered = F.concat(
            F.lit(template.begin), opener, template.escape(text, level), closer
        )
        return F.when(
            template.parse(rendered) == F.array(_turn(role, text)), level.value
        )

    return F.coalesce(*map(try_level, Escaping), _round_trip_error())


def _render_turn(
    template: ChatTemplate, turn: Column, loss_roles: Collection[str]
) -> Column:
    def render_at_level(level: Escaping) -> Column:
        opener, closer = template.frame(turn.role, level)
        rendered = F.struct(
            opener.alias("opener"),
            template.escape(turn.text, level).alias("content"),
            closer.alias("closer"),
            turn.role.isin(*loss_roles).alias("has_loss"),
        )
        return F.when(turn.level == level.value, rendered)

    return F.coalesce(*map(render_at_level, Escaping))


def _loss_spans(rendered: Column, start_offset: int) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.opener)
        length = F.length(turn.content)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn.has_loss, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return make_state(start + length + F.length(turn.closer), spans)

    return F.aggregate(
        rendered, make_state(F.lit(start_offset), F.array().cast(_SPANS_TYPE)), add_turn
    ).spans


def _round_trip_error() -> Column:
    message = F.lit("the chat template cannot express conversation")
    return F.raise_error(F.concat_ws(" ", message, F.col("conv_id").cast("string")))
