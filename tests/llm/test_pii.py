"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from ridelake.llm import jobs
from ridelake.llm.deobfuscation import NormalisedText
from ridelake.llm.pii import PII_KINDS, detect_pii, personal_spans, redact, redact_pii
from tests.llm.support import EDGE_CASE_ROWS, frame, sample_rows
from tests.support import assert_rows_equal, collect_rows, get_sample_dir

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "sam [at] example [dot] com"),
        ("email", "sam(AT)example(DOT)org"),
        ("email", "sam dot lee at mail dot example dot com"),
        ("email", "sam at example [dot] com"),
        ("email", "sam AT example.com"),
        ("email", "john dot doe at example.com"),
        ("email", "john [ dot ] doe at example.com"),
        ("email", "john(DOT)doe at example.com"),
        ("email", "j\u043ehn at example.com"),
        ("email", "jo\u200bhn at example.com"),
        ("email", "sam @ example.com"),
        ("email", "sаm＠ехаmple．com"),
        ("email", "sam​@​exam\xadple.com"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "１９２.٠.𝟐.①"),
        ("ip", "192 dot 168 dot one dot one"),
        ("ip", "one dot 0 dot 2 dot one"),
        ("card", "4111 1111 1111 11 one one"),
        ("card", "four 111 1111 1111 111 one"),
        ("card", "4111 1111 1111 1112 one"),
        ("phone", "plus one 202 555 0147"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "4111 one 111‑1111‑1111"),
        ("phone", "plus one (two zero two) five five five-zero one four seven"),
        ("phone", "+33 un deux trois quatre cinq six sept huit neuf"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguised):
    prefix = "İ🚌 (at) ​ nine, eight, seven go! Reach "
    text = f"{prefix}{disguised}, thanks"
    assert personal_spans(text) == [
        (kind, len(prefix), len(prefix) + len(disguised), True)
    ]
    assert redact(text) == f"{prefix}[{kind.upper()}], thanks"


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("４111 1111 1111 1111 two days ago", "[CARD] two days ago"),
        ("card two 4111 1111 1111 111 one", "card two [CARD]"),
        ("four 111 1111 1111 1111 two days ago", "[CARD] two days ago"),
        ("4111 1111 1111 111 one two days ago", "[CARD] two days ago"),
        ("+1 202 555 01 four seven", "[PHONE]"),
        ("+１ 202 555 0147 Un an plus tard", "[PHONE] Un an plus tard"),
        ("room 12 six ４111 1111 1111 1111 six", "room 12 six [CARD] six"),
    ],
)
def test_disambiguates_number_words_at_span_boundaries(text, redacted):
    assert redact(text) == redacted
    assert sum(is_obfuscated for *_, is_obfuscated in personal_spans(text)) == 1


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com, then meet at noon. Be there on the dot please.",
        "One or two of the nine came, plus three more; un, dos, tres.",
        "Version 1.2.3, host 300.1.2.3, order 4111 1111 1111 1112 un jour, call +1 234.",
        "The café at example.com and Sam’s at example.org are well–known at example.net.",
        "Просто текст, και λίγα ελληνικά.",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert personal_spans(text) == []


def test_unobfuscated_spans_match_reference_on_random_text():
    rng = random.Random(9)
    fragments = [
        *"@@..++- ()a_1",
        "b.c",
        "255",
        "007",
        "1.2.",
        "4111 1111",
        "1111-1111",
        "5555",
        " dot ",
        "о",
        " six ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        spans = personal_spans(text)
        assert [span[:3] for span in spans if not span[3]] == find_reference_spans(text)
        assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


def test_source_offsets_track_expansions_contractions_and_deletions():
    normalised = NormalisedText(
        "abcdef", [lambda _: [(0, 1, ""), (2, 3, "XYZ")], lambda _: [(4, 6, "-")]]
    )
    assert normalised.text == "bXYZ-f"
    assert [normalised.source_span(i, i + 1) for i in range(6)] == [
        (1, 2),
        *[(2, 3)] * 3,
        (3, 5),
        (5, 6),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "+1 ", "a@", "one ", " at a", "[at]", "а ", " at a.b"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    personal_spans(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_redaction_preserves_schema_and_non_pii_content(spark):
    rows = [*EDGE_CASE_ROWS, (20, "To jоe@example.com or 192.0.2.1.")]
    docs_df = frame(spark, rows).withColumn("n_chars", lit(-1))
    redacted_df = redact_pii(docs_df, length_col="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        *((*row, -1) for row in EDGE_CASE_ROWS),
        (20, "To [EMAIL] or [IP].", 19),
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_edge_case_rows_and_empty_input(spark):
    assert_rows_equal(
        detect_pii(frame(spark, EDGE_CASE_ROWS)),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert collect_rows(detect_pii(frame(spark, []))) == []


def test_sample_report(spark):
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        spans_str = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(spans_str.count, PII_KINDS),
                sha256(spans_str.encode()).hexdigest(),
                spans_str,
            )
        )
    assert_rows_equal(
        jobs.personal_data_report(spark, get_sample_dir("sf0.01")), expected
    )
