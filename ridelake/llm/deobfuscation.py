"""Transducers that deobfuscate identifiers while tracking each character's source offset.

A transducer takes a text and yields ordered, non-overlapping edits. Each edit is the start and end
of a span, and its replacement string.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from functools import lru_cache, partial

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic letters, Greek letters and punctuation, mapped by position to their ASCII lookalikes.
_HOMOGLYPHS = {
    "авекмнорстухіјѕԁһ": "abekmhopctyxijsdh",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορτυχ": "aikvoptux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−。": "-----.",
}

# The words for 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = [
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
_MIN_SPELLED_RUN = 3


def _build_ascii_translation_table() -> dict[int, str]:
    """Map homoglyphs, decimal digits and characters whose NFKC form is one ASCII character to ASCII."""
    table = {
        ord(char): target
        for chars, targets in _HOMOGLYPHS.items()
        for char, target in zip(chars, targets)
    }
    for code_point in (0xA0, *range(0x370, 0x10000), *range(0x1D400, 0x1D800)):
        char = chr(code_point)
        target = (
            str(unicodedata.decimal(char))
            if char.isdecimal()
            else unicodedata.normalize("NFKC", char)
        )
        if len(target) == 1 and target.isascii():
            table[code_point] = target
    return table


_ASCII_TRANSLATION_TABLE = _build_ascii_translation_table()
_NON_LATIN_PATTERN = re.compile("[^\x00-\x9f\xa1-\u036f]+")
_INVISIBLE_CHAR_PATTERN = re.compile("[\xad\u200b-\u200f\u2060\ufeff]")

_WORD_TO_DIGIT = {
    word: str(digit)
    for words in _DIGIT_NAMES
    for digit, word in enumerate(words.split())
}
_DIGIT_WORD_PATTERN = re.compile(rf"\b(?:{'|'.join(_WORD_TO_DIGIT)})\b")
_NUMBER_GAP_PATTERN = re.compile(r"(?:[0-9 ,.()-]){1,24}")
_DIGIT_BEFORE_PATTERN = re.compile(r"[0-9+][ .()-]{1,3}\Z")
_DIGIT_AFTER_PATTERN = re.compile(r"[ .()-]{1,3}[0-9]")
_COMPLETE_CARD_PATTERN = re.compile(r"(?:[0-9][ -]?){15}[0-9] \Z")
_COMPLETE_PHONE_PATTERN = re.compile(r"\+(?:[0-9][ ().-]*+){8,15}\Z")
_ARTICLE_PATTERN = re.compile(r"(?:one|uno?) [^\W\d]", re.IGNORECASE)
_SPOKEN_PLUS_PATTERN = re.compile(r"plus(?<!\wplus) ?(?=[0-9])")

_BRACKETED_SYMBOL_PATTERN = re.compile(r"[\[({<] ?(?:(at|@)|dot|\.) ?[\])}>] ?")
_SPOKEN_DOT_PATTERN = re.compile(r" dot (?<=[a-z0-9] dot )(?=[a-z0-9])")
_SPACED_AT_PATTERN = re.compile(r" @ (?=[a-z0-9-]{1,63}(?:\.| dot )[a-z])")
_SPOKEN_AT_PATTERN = re.compile(
    r" at (?=[a-z0-9.-]{1,253}(?: dot | ?[\[({<] ?(?:dot|\.) ?[\])}>] ?)[a-z]{2})"
)
_UPPERCASE_AT_PATTERN = re.compile(r" AT (?<=[a-z0-9] AT )(?=[a-z0-9-]{1,63}\.[a-z])")
_BARE_AT_PATTERN = re.compile(r" at (?=[^\s.]{1,63}\.\w)")
_DOTTED_LOCAL_PART_PATTERN = re.compile(
    r"(?:\w dot |[\[({<] ?(?:dot|\.) ?[\])}>] ?)[\w.%+-]++\Z"
)
_MIXED_SCRIPT_PATTERN = re.compile(r"[a-z0-9][^\x00-\x7f]|[^\x00-\x7f][a-z0-9]")
_LOCAL_PART_PATTERN = re.compile(
    r"(?<![\w.%+\xad\u200b-\u200f\u2060\ufeff-])[\w.%+\xad\u200b-\u200f\u2060\ufeff-]++\Z"
)


def at_after_disguise(text: str) -> Iterator[Edit]:
    """Replace a bare "at" with ``@`` after a local part with an obfuscated dot, homoglyphs or invisible characters."""
    lowered = _lower_preserving_offsets(text)
    for match in _BARE_AT_PATTERN.finditer(lowered):
        end = match.start()
        start = lowered.rfind(" ", 0, end) + 1
        if local_part := _LOCAL_PART_PATTERN.search(text, start, end):
            normalised = _INVISIBLE_CHAR_PATTERN.sub("", local_part[0]).translate(
                _ASCII_TRANSLATION_TABLE
            )
            is_obfuscated = normalised.isascii() and _MIXED_SCRIPT_PATTERN.search(
                lowered, *local_part.span()
            )
            if is_obfuscated or _DOTTED_LOCAL_PART_PATTERN.search(
                lowered, max(start - len("[ dot ] "), 0), end
            ):
                yield *match.span(), "@"


def invisible_characters(text: str) -> Iterator[Edit]:
    """Remove soft hyphens and zero-width characters."""
    return _iter_regex_edits(_INVISIBLE_CHAR_PATTERN, text, "")


def homoglyphs(text: str) -> Iterator[Edit]:
    """Replace lookalike letters, digits and punctuation with their ASCII equivalents."""
    for match in _NON_LATIN_PATTERN.finditer(text):
        yield *match.span(), match[0].translate(_ASCII_TRANSLATION_TABLE)


def spoken_at(text: str) -> list[Edit]:
    """Replace a bare "at" with ``@``, but only before an obfuscated domain or as "AT" in a lowercase address."""
    lowered = _lower_preserving_offsets(text)
    searches = [
        (_SPOKEN_AT_PATTERN, lowered),
        (_SPACED_AT_PATTERN, lowered),
        (_UPPERCASE_AT_PATTERN, text),
    ]
    return sorted(
        {
            edit
            for pattern, variant in searches
            for edit in _iter_regex_edits(pattern, variant, "@")
        }
    )


def bracketed_marks(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)`` and similar with ``@`` or ``.``, consuming an optional space on each side."""
    last_end = 0
    for match in _BRACKETED_SYMBOL_PATTERN.finditer(_lower_preserving_offsets(text)):
        has_leading_space = match.start() > last_end and text[match.start() - 1] == " "
        last_end = match.end()
        yield match.start() - has_leading_space, last_end, "@" if match[1] else "."


def spoken_dot(text: str) -> Iterator[Edit]:
    """Replace "dot" between two words with ``.``."""
    return _iter_regex_edits(_SPOKEN_DOT_PATTERN, _lower_preserving_offsets(text), ".")


def spelled_digits(text: str, leading: int = 2, trailing: int = 2) -> Iterator[Edit]:
    """Convert digit words to digits when they form a run of at least three or are adjacent to numerals.

    For runs of one or two words next to a number, the nearest ``leading`` words before it and ``trailing``
    words after it are converted. Short runs elsewhere are treated as prose and left unchanged. So is an
    article, as in "un jour", that follows a full-length card number or, if capitalised, a phone number.
    """
    for run, unambiguous_edits in _find_digit_runs(text):
        if unambiguous_edits:
            yield from unambiguous_edits
        elif words := _select_intended_digits(text, run, leading, trailing):
            yield from _iter_digit_edits(text, words)


def spoken_plus(text: str) -> Iterator[Edit]:
    """Replace "plus" before a digit with ``+``."""
    return _iter_regex_edits(_SPOKEN_PLUS_PATTERN, _lower_preserving_offsets(text), "+")


TRANSDUCERS: tuple[Transducer, ...] = (
    at_after_disguise,
    invisible_characters,
    homoglyphs,
    spoken_at,
    bracketed_marks,
    spoken_dot,
    spelled_digits,
    spoken_plus,
)

# Conservative variants of the transducers that can mistake an ordinary word for part of an identifier.
_CONSERVATIVE_VARIANTS: dict[Transducer, list[Transducer]] = {
    at_after_disguise: [lambda _: ()],
    spelled_digits: [
        partial(spelled_digits, leading=leading, trailing=trailing)
        for leading in range(_MIN_SPELLED_RUN)
        for trailing in range(_MIN_SPELLED_RUN)
    ],
}


class NormalisedText:
    """The ``text`` produced by a chain of transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text = source
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._rewrite(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span ``text[start:end]`` back to its offsets in the source."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end

    def edited(self, edits: Iterable[Edit]) -> NormalisedText:
        """Return a copy with ``edits`` applied to its text."""
        result = copy(self)
        result._alignments = list(self._alignments)
        result._rewrite(edits)
        return result

    def _rewrite(self, edits: Iterable[Edit]) -> None:
        parts = []
        alignment = [(0, 0, 0, 0)]
        last_end = 0
        shift = 0
        for start, end, replacement in edits:
            parts += self.text[last_end:start], replacement
            last_end = end
            if len(replacement) != end - start:
                alignment.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
        self.text = "".join([*parts, self.text[last_end:]])
        self._alignments.append(alignment)


def iter_normalised_variants(
    text: NormalisedText, transducers: Sequence[Transducer] = TRANSDUCERS
) -> Iterator[NormalisedText]:
    """Yield the normalised variants of a text, both with and without ambiguous edits.

    A "two" next to a number may be one of its digits, or an ordinary word that would break its checksum.
    """
    for next_index, transducer in enumerate(transducers, 1):
        if edits := tuple(transducer(text.text)):
            conservative_edits = (
                tuple(variant(text.text))
                for variant in _CONSERVATIVE_VARIANTS.get(transducer, ())
            )
            for candidate_edits in dict.fromkeys([edits, *conservative_edits]):
                yield from iter_normalised_variants(
                    text.edited(candidate_edits), transducers[next_index:]
                )
            return
    yield text


@lru_cache(maxsize=1)
def _find_digit_runs(text: str) -> list[tuple[list[re.Match], list[Edit]]]:
    """Return each run of digit words, with its edits if unambiguous. Cached for the conservative variants."""
    runs: list[list[re.Match]] = []
    for word in _DIGIT_WORD_PATTERN.finditer(_lower_preserving_offsets(text)):
        if not runs or not _NUMBER_GAP_PATTERN.fullmatch(
            text, runs[-1][-1].end(), word.start()
        ):
            runs.append([])
        runs[-1].append(word)
    return [
        (
            run,
            list(_iter_digit_edits(text, run)) if len(run) >= _MIN_SPELLED_RUN else [],
        )
        for run in runs
    ]


def _iter_digit_edits(text: str, words: list[re.Match]) -> Iterator[Edit]:
    for word, next_start in zip(
        words, [*(next_word.start() for next_word in words[1:]), words[-1].end()]
    ):
        drop_separator = text[word.end() : next_start] in (" ", "-", ", ")
        yield word.start(), (
            next_start if drop_separator else word.end()
        ), _WORD_TO_DIGIT[word[0]]


def _select_intended_digits(
    text: str, run: list[re.Match], leading: int, trailing: int
) -> list[re.Match]:
    start, end = run[0].start(), run[-1].end()
    before = _DIGIT_BEFORE_PATTERN.search(text, max(start - 4, 0), start)
    after = _DIGIT_AFTER_PATTERN.match(text, end)
    if len(run) >= _MIN_SPELLED_RUN or (before and after):
        return run
    if not leading and not trailing:
        return []
    if any(map(str.isdigit, text[start:end])):
        # The two words are separated by numerals, so evaluate each one independently.
        return [
            word
            for word in run
            if _select_intended_digits(text, [word], leading, trailing)
        ]
    if before:
        prefix = text[max(start - 32, 0) : start]
        is_complete = _COMPLETE_CARD_PATTERN.search(prefix) or (
            text[start:end].istitle() and _COMPLETE_PHONE_PATTERN.search(prefix)
        )
        return (
            []
            if is_complete and len(run) == 1 and _ARTICLE_PATTERN.match(text, start)
            else run[:trailing]
        )
    return run[max(len(run) - leading, 0) :] if after else []


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map an output position to its input span. Each alignment entry is an output span and its input span."""
    _, output_end, start, end = alignment[
        bisect_right(alignment, position, key=lambda entry: entry[0]) - 1
    ]
    if position < output_end:
        return start, end
    return end + position - output_end, end + position - output_end + 1


def _iter_regex_edits(
    pattern: re.Pattern, text: str, replacement: str
) -> Iterator[Edit]:
    return ((*match.span(), replacement) for match in pattern.finditer(text))


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase ``text`` while preserving offsets. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "I").lower()
