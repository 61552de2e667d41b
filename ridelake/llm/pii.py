"""Detection and redaction of personally identifiable information (PII), including obfuscated forms."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, struct, when

from ridelake.llm.batches import apply_text_udf
from ridelake.llm.deobfuscation import (
    TRANSDUCERS,
    NormalisedText,
    Transducer,
    iter_normalised_variants,
)
from ridelake.llm.documents import select_texts

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind string, start long, end long, disguised boolean>>"

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERN = re.compile(r"[0-9][0-9 .-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def detect_pii(
    docs: DataFrame,
    transducers: Sequence[Transducer] = TRANSDUCERS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each row's text, without a shuffle.

    Detects email addresses, IPv4 addresses, card numbers of 16 to 19 digits that pass the Luhn check,
    and phone numbers of 8 to 15 digits with a leading plus. Searches the original text and each variant
    normalised by ``transducers``; matches found only in a variant are flagged as ``disguised``. Spans are
    end-exclusive code point offsets into the original text, sorted in ``PII_KINDS`` order, then by start.

    A null or empty text has no spans. Rows are processed independently, including duplicate rows and null
    or duplicate ids. Empty input gives empty output. Runtime is linear in text length. Texts are never
    truncated, and other columns are ignored regardless of their names.
    """
    spans = apply_text_udf(
        partial(personal_spans, transducers=transducers), SPANS_SCHEMA, "text"
    )
    return select_texts(docs, id_col, text_col).select("doc_id", spans.alias("spans"))


def redact_pii(
    docs: DataFrame,
    transducers: Sequence[Transducer] = TRANSDUCERS,
    *,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each span that ``detect_pii`` reports with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans become one placeholder, named after the first. ``length_col`` is updated only for
    texts that changed. All other characters, rows and columns are preserved, and a null text stays null.
    """

    def redact_or_none(text: str) -> str | None:
        redacted = redact(text, transducers)
        return None if redacted == text else redacted

    row, redacted_text = col("row"), col("new")
    updated_row = row.withField(text_col, redacted_text)
    if length_col:
        updated_row = updated_row.withField(
            length_col, length(redacted_text).cast(docs.schema[length_col].dataType)
        )
    rows = docs.select(
        struct("*").alias("row"),
        apply_text_udf(redact_or_none, "string", text_col).alias("new"),
    )
    return rows.select(
        when(redacted_text.isNull(), row).otherwise(updated_row).alias("row")
    ).select("row.*")


def personal_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[tuple[str, int, int, bool]]:
    """Return the kind, start and end of each PII match in a text, and whether it was obfuscated."""
    spans = dict.fromkeys(_find_identifiers(text), False)
    variant_spans = {
        (kind, *variant.source_span(start, end))
        for variant in iter_normalised_variants(NormalisedText(text, ()), transducers)
        if variant.text != text
        for kind, start, end in _find_identifiers(variant.text)
    }
    for span in _merge_overlapping_spans(variant_spans - spans.keys()):
        spans.setdefault(span, True)
    return [
        (*span, spans[span])
        for span in sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span))
    ]


def redact(text: str, transducers: Sequence[Transducer] = TRANSDUCERS) -> str:
    """Replace the PII in a single text with placeholders."""
    parts, last_end = [], 0
    for kind, start, end, _ in sorted(
        personal_spans(text, transducers), key=lambda span: span[1]
    ):
        if start >= last_end:
            parts += text[last_end:start], f"[{kind.upper()}]"
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


def _merge_overlapping_spans(
    spans: set[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Merge overlapping spans of the same kind, since they are variants of the same identifier."""
    merged: list[tuple[str, int, int]] = []
    for kind, start, end in sorted(spans):
        if merged and merged[-1][0] == kind and start < merged[-1][2]:
            merged[-1] = kind, merged[-1][1], max(end, merged[-1][2])
        else:
            merged.append((kind, start, end))
    return merged


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    yield from _find_emails(text)
    for number in _NUMBER_PATTERN.finditer(text):
        for address in _IP_PATTERN.finditer(text, *number.span()):
            octets = [octet.lstrip("0") for octet in address[0].split(".")]
            if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
                yield "ip", *address.span()
        for card in _CARD_PATTERN.finditer(text, *number.span()):
            digits = _extract_digits(card[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                yield "card", *card.span()
    for phone in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_extract_digits(phone[0])) <= 15:
            yield "phone", *phone.span()


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Match each domain, then scan backwards for the local part, to avoid rescanning long words."""
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield "email", start, last_end


def _extract_digits(number: str) -> list[int]:
    return [int(char) for char in number if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
