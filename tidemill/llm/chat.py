"""Build training examples from conversations, one for each participant's perspective."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.expressions import named_struct
from tidemill.operators.columns import column
from tidemill.operators.ordered import with_running_aggregate

UNKNOWN_SPEAKER = "unknown"

# Fixed overhead added to each turn's size, so that empty turns also count toward the part size.
_TURN_OVERHEAD_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant: str = "assistant"
    system: str = "system"
    user: str = "user name="


CHAT_MARKUP = ChatTemplate()


def rotate_perspectives(
    turns: DataFrame,
    *,
    id_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    narrators: Sequence[str] = ("system",),
    template: ChatTemplate = CHAT_MARKUP,
    part_chars: int = 2**18,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    The other participants become named users, and ``narrators`` keep the system role. The result
    contains the ID, ``perspective``, ``part``, the rendered ``text``, a ``turn_mask`` that is true
    for assistant turns, and their ``loss_spans``. Each span covers a turn's text and closing
    marker, as zero-based, end-exclusive code point offsets.

    Conversations longer than ``part_chars`` are split at turn boundaries, never within a turn. The
    splits are the same for all perspectives, and concatenating the parts in ``part`` order gives
    the full rendered conversation.

    Null text is treated as empty and a null speaker as "unknown". Turns with a null ID form one
    conversation. Null turn numbers sort last, ties are broken by speaker and text, and duplicate
    rows are kept. Narrator-only conversations and empty input produce no rows. Template markers in
    a text or speaker name are escaped by inserting a space, so that no speaker can inject a turn.
    """
    normalized_df = turns.select(
        named_struct(id=column(id_column)).alias("conversation"),
        column(order_column).alias("number"),
        F.coalesce(column(speaker_column).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        _sanitize_markers(F.coalesce(column(text_column), F.lit("")), template).alias(
            "content"
        ),
    )
    participants_df = (
        normalized_df.filter(~F.col("speaker").isin(list(narrators)))
        .select("conversation", F.col("speaker").alias("perspective"))
        .distinct()
    )
    rendered_turns = F.transform(
        "turns", lambda turn: _render_turn(turn, narrators, template)
    )
    return (
        _group_turns_by_part(normalized_df, part_chars)
        .join(participants_df.hint("merge"), "conversation")
        .select("conversation", "perspective", "part", rendered_turns.alias("turns"))
        .select(
            F.col("conversation.id").alias(id_column),
            "perspective",
            "part",
            F.array_join("turns.text", "").alias("text"),
            F.col("turns.own").alias("turn_mask"),
            _compute_loss_spans(F.col("turns")).alias("loss_spans"),
        )
    )


def _group_turns_by_part(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Group by conversation and ``part``, collecting an ordered ``turns`` array for each."""
    turn_size = (
        F.length("content").cast("bigint") + F.length("speaker") + _TURN_OVERHEAD_CHARS
    )
    order_by = [F.col("number").asc_nulls_last(), "speaker", "content"]
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("reached", "speaker", "content"))
    )
    return (
        with_running_aggregate(
            turns_df, "reached", "sum", turn_size, order_by, ["conversation"]
        )
        .groupBy(
            "conversation",
            F.floor((F.col("reached") - turn_size) / part_chars).alias("part"),
        )
        .agg(sorted_turns.alias("turns"))
    )


def _render_turn(
    turn: Column, narrators: Sequence[str], template: ChatTemplate
) -> Column:
    is_assistant = turn["speaker"] == F.col("perspective")
    speaker_name = _sanitize_markers(
        F.translate(turn["speaker"], "\r\n", "  "), template
    )
    role = (
        F.when(is_assistant, template.assistant)
        .when(turn["speaker"].isin(list(narrators)), template.system)
        .otherwise(F.concat(F.lit(template.user), speaker_name))
    )
    header = F.concat(F.lit(template.opening), role, F.lit("\n"))
    text = F.concat(header, turn["content"], F.lit(f"{template.closing}\n"))
    return named_struct(own=is_assistant, header_chars=F.length(header), text=text)


def _compute_loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc["at"] + F.length(turn["text"])
        span = named_struct(start=acc["at"] + turn["header_chars"], end=end - 1)
        spans = F.when(turn["own"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return named_struct(at=end, spans=spans)

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(turns, named_struct(at=F.lit(0), spans=empty_spans), add_turn)[
        "spans"
    ]


def _sanitize_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in filter(None, (template.opening, template.closing)):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text
