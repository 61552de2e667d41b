"""Chat template formatting with a lossless round trip: parsing the output recovers the original turns.

The grammar, where a *control token* is any ``<|name|>``::

    conversation = turn*
    turn         = start-token role newline text end-token newline

Roles and text cannot contain control tokens, and roles cannot contain newlines, so these are escaped:
``<|name|>`` gets a backslash after its ``<``, and a newline in a role becomes ``%0A``.
This module uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    instr,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from ridelake.functions.values import evaluate_once
from ridelake.llm.documents import sanitise_text
from ridelake.operators.sequences import Sum, scan

_CONTROL_TOKEN_PATTERN = r"<\|\w++\|>"
_CONTROL_START_PATTERN = r"<(?=\|\w++\|>)"
_CONTROL_OR_ESCAPE_START_PATTERN = r"<(?=\\*+\|\w++\|>)"
_ESCAPE_START_PATTERN = r"<\\(?=\\*+\|\w++\|>)"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders and parses turns delimited by start and end control tokens."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def __post_init__(self) -> None:
        tokens = {self.start, self.end}
        if len(tokens) < 2 or not all(
            re.fullmatch(r"<\|\w+\|>", token, re.ASCII) for token in tokens
        ):
            raise ValueError(
                "A template needs two different controls of the form <|name|>"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        return concat(lit(self.start), role, lit("\n"), text, lit(f"{self.end}\n"))

    def parse(self, formatted: Column) -> Column:
        """Parse the well-formed turns into an array of structs with unescaped ``role`` and ``text``.

        The text is split before every control token, as a tokenizer would split it. A turn is a segment
        that begins with the start token and is immediately followed by the end token.
        """

        def parse_turns(segments: Column) -> Column:
            def is_turn(segment: Column, index: Column) -> Column:
                is_closed = get(segments, index + 1) == f"{self.end}\n"
                return (
                    segment.startswith(self.start) & segment.contains("\n") & is_closed
                )

            return transform(F.filter(segments, is_turn), parse_fields)

        def parse_fields(segment: Column) -> Column:
            role = substr(substring_index(segment, "\n", 1), lit(len(self.start) + 1))
            text = substr(segment, instr(segment, "\n") + 1)
            return _make_turn_struct(_unescape_newlines(unescape(role)), unescape(text))

        return evaluate_once(
            split(formatted, f"(?={_CONTROL_TOKEN_PATTERN})"), parse_turns
        )

    def escape(self, role: Column, text: Column) -> Column:
        """Return ``role`` and ``text`` with the minimum escaping needed for a render/parse round trip.

        ``level`` records what was escaped: 0 nothing, 1 control tokens, 2 also text that resembles an
        escaped control token, and 3 also newlines and percent signs in the role.
        """
        strict_role = _add_backslash(role, _CONTROL_OR_ESCAPE_START_PATTERN)
        strict_text = _add_backslash(text, _CONTROL_OR_ESCAPE_START_PATTERN)
        candidates = [
            (role, text),
            (
                _add_backslash(role, _CONTROL_START_PATTERN),
                _add_backslash(text, _CONTROL_START_PATTERN),
            ),
            (strict_role, strict_text),
            (_escape_newlines(strict_role), strict_text),
        ]
        expected = array(_make_turn_struct(role, text))
        valid_candidates = [
            when(
                self.parse(self.render(*candidate)) == expected,
                _make_turn_struct(*candidate).withField("level", lit(level)),
            )
            for level, candidate in enumerate(candidates)
        ]
        return coalesce(
            *valid_candidates,
            raise_error("No escaping lets a turn parse back unchanged"),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each conversation as one string from which ``template.parse`` recovers the original turns.

    Returns ``conv_id``, ``formatted``, the number of ``escaped_turns``, and ``loss_spans``. Each span
    locates the text of a turn whose role is in ``loss_roles``, with ``start`` and ``end`` in code points
    and ``byte_start`` and ``byte_end`` in UTF-8 bytes. End offsets are exclusive.

    A null role or text is treated as empty. Turns are ordered by turn number (nulls last), role and text;
    duplicate rows produce duplicate turns. Rows with a null id form one conversation. Other columns are
    ignored, and empty input gives empty output. Text is never truncated.

    Turns are escaped and validated map-side, then shuffled once. A conversation is a single output
    value, so it must fit in one row; ``format_conversation_parts`` handles conversations of any size.
    """
    rendered = _render_turns(
        turns, template, loss_roles, id_col, turn_col, role_col, text_col
    )
    return _concat_turns(rendered, template, ["conv_id"])


def format_conversation_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_bytes: int = 1 << 20,
    loss_roles: Sequence[str] = ("assistant",),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render conversations like ``format_conversations``, but return one row per conversation ``part``.

    Part ``n`` contains the complete turns that start in the ``n``-th range of ``part_bytes`` (zero-based),
    so part numbers can be skipped after a longer turn. Each part parses independently, and its spans are
    relative to its own start. Concatenating the parts in order gives the full formatted conversation.

    Offsets in very large conversations are computed in blocks, so no task or row holds all the turns.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    with_offsets = scan(
        _render_turns(
            turns, template, loss_roles, id_col, turn_col, role_col, text_col
        ),
        ["conv_id"],
        _get_turn_order(),
        {"bytes_before": Sum(octet_length("rendered"))},
        sized_by=turns.select(col(id_col).alias("conv_id")),
    )
    parts = with_offsets.withColumn(
        "part", expr(f"ifnull(bytes_before, 0) div {part_bytes}")
    )
    return _concat_turns(parts, template, ["conv_id", "part"])


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit counts and checksums using only the formatted text and loss spans.

    ``turns_sha256`` hashes role, newline, text, newline for each parsed turn. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the concatenated, unescaped text in the loss spans.
    """

    def extract_loss_text(utf8: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substring(
                utf8, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
            )
            return unescape(span_bytes.cast("string"))

        return array_join(transform("loss_spans", extract_span), "")

    parsed = conversations.select(
        "conv_id",
        template.parse(col("formatted")).alias("turns"),
        evaluate_once(col("formatted").cast("binary"), extract_loss_text).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def unescape(text: Column) -> Column:
    """Unescape control tokens."""
    return regexp_replace(text, _ESCAPE_START_PATTERN, "<")


def _render_turns(
    turns: DataFrame,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    id_col: str,
    turn_col: str,
    role_col: str,
    text_col: str,
) -> DataFrame:
    role = sanitise_text(role_col)
    text = sanitise_text(text_col)
    return turns.select(
        col(id_col).alias("conv_id"),
        col(turn_col).alias("turn"),
        role.isin(list(loss_roles)).alias("trained"),
        inline(array(template.escape(role, text))),
    ).withColumn("rendered", template.render(col("role"), col("text")))


def _get_turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _concat_turns(
    rendered: DataFrame, template: ChatTemplate, keys: Sequence[str]
) -> DataFrame:
    """Concatenate each group's turns in order and compute loss spans for the ``trained`` turns."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*_get_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_length = len(template.end) + 1
    end = F.sum(length("rendered")).over(window) - suffix_length
    byte_end = F.sum(octet_length("rendered")).over(window) - suffix_length
    span = struct(
        (end - length("text")).alias("start"),
        end.alias("end"),
        (byte_end - octet_length("text")).alias("byte_start"),
        byte_end.alias("byte_end"),
    )
    sorted_turns = sort_array(collect_list(struct("span.end", "rendered")))
    return (
        rendered.withColumn("span", span)
        .groupBy(*keys)
        .agg(
            array_join(sorted_turns["rendered"], "").alias("formatted"),
            count_if(col("level") > 0).alias("escaped_turns"),
            sort_array(collect_list(when(col("trained"), col("span")))).alias(
                "loss_spans"
            ),
        )
    )


def _make_turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _add_backslash(text: Column, start_pattern: str) -> Column:
    return regexp_replace(text, start_pattern, r"<\\")


def _escape_newlines(role: Column) -> Column:
    return replace(replace(role, lit("%"), lit("%25")), lit("\n"), lit("%0A"))


def _unescape_newlines(role: Column) -> Column:
    return replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%"))
