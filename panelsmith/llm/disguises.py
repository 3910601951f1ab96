"""Transducers that deobfuscate identifiers in text and track offsets back to the source."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

# ASCII equivalents of Cyrillic and Greek homoglyphs, Unicode dashes, and the ideographic full stop.
HOMOGLYPHS = {
    **dict(zip("авсԁеһіјкморԛѕтԝху", "abcdehijkmopqstwxy", strict=True)),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY", strict=True)),
    **dict(zip("αικορυν", "aikopuv", strict=True)),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ", strict=True)),
    **dict.fromkeys("‐‑‒–−", "-"),
    "。": ".",
}
# Latin letters that resemble digits inside a number.
DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")
# Vocabulary for spelled-out numbers.
DIGIT_NAMES = "zero one two three four five six seven eight nine".split()
TEEN_NAMES = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS_NAMES = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORD_VALUES = dict(
    zip(
        ["oh", *DIGIT_NAMES, *TEEN_NAMES, *TENS_NAMES],
        [0, *range(20), *range(20, 100, 10)],
        strict=True,
    )
)
REPEAT_WORD_COUNTS = {"double": 2, "triple": 3}
SYMBOLS_BY_NAME = {"at": "@", "dot": ".", "plus": "+", "dash": "-"}
# Common top-level domains. A bare "at" is treated as prose unless it precedes a domain ending in one of these.
TOP_LEVEL_DOMAINS = "com org net edu gov mil int info biz io co ai dev app eu uk us ca au de fr es it nl ch ru cn jp br in"


class Edit(NamedTuple):
    """A span of rewritten text and the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites every match of ``pattern`` to ``output(matched text)``."""

    pattern: re.Pattern[str]
    output: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that changed its length."""
        edits: list[Edit] = []

        def replace_match(match: re.Match[str]) -> str:
            replacement = self.output(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


@dataclass(frozen=True)
class NormalisedText:
    """Deobfuscated text with the edits recorded by each transducer."""

    text: str
    history: Sequence[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the source text."""
        for edits in reversed(self.history):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def plain_character(character: str) -> str:
    """Fold a non-ASCII character to ASCII where possible, dropping invisible characters and combining marks."""
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return ""
    if category == "Nd":
        return str(unicodedata.decimal(character))
    normalised = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else character


def _words_to_digits(dictated: str) -> str:
    def decode_group(first: str, second: str = "zero") -> str:
        return (
            str(NUMBER_WORD_VALUES[second]) * REPEAT_WORD_COUNTS[first]
            if first in REPEAT_WORD_COUNTS
            else str(NUMBER_WORD_VALUES[first] + NUMBER_WORD_VALUES[second])
        )

    return "".join(
        decode_group(*re.split("[ -]", group))
        for group in re.findall(DIGIT_GROUP_PATTERN, dictated.lower())
    )


def _decode_symbol(disguised: str) -> str:
    name = disguised.strip(" _()[]{}<>").lower()
    return SYMBOLS_BY_NAME.get(name, name)


def _compile_ignore_case(pattern: str) -> re.Pattern[str]:
    return re.compile(pattern, re.IGNORECASE | re.ASCII)


def _word_alternation(words: Iterable[str]) -> str:
    return rf"(?ai:{'|'.join(words)})\b"


# Matches "double five", "forty-two", or a single number word.
DIGIT_GROUP_PATTERN = (
    rf"(?:{_word_alternation(REPEAT_WORD_COUNTS)}[ -]{_word_alternation(['oh', *DIGIT_NAMES])}"
    rf"|{_word_alternation(TENS_NAMES)}[ -]{_word_alternation(DIGIT_NAMES[1:])}|{_word_alternation(NUMBER_WORD_VALUES)})"
)
# A three-letter lookahead rejects most words before the long alternations are tried.
NUMBER_START_PATTERN = rf"\b(?=(?ai:{'|'.join(sorted({word[:3] for word in [*NUMBER_WORD_VALUES, *REPEAT_WORD_COUNTS]} - {'oh'}))}))"
ESCAPE_PATTERN = (
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);|%(?:40|2[BbEe])"
)
HOMOGLYPH_NUMBER_PATTERN = (
    r"\b(?:[0-9]++[OoIl]|[OoIl]++[0-9]|(?<=[0-9]\.)[Ol](?=\.[0-9]))[0-9OoIl]*+\b"
)
TLD_PATTERN = _word_alternation(TOP_LEVEL_DOMAINS.split())
OBFUSCATED_DOT_PATTERN = r"(?: dot | ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?)"
OBFUSCATED_DOMAIN_PATTERN = (
    rf"(?:[a-z0-9.-]++{OBFUSCATED_DOT_PATTERN}(?!at ))+{TLD_PATTERN}"
)
TRANSDUCERS = (
    # Characters: HTML and URL escapes, non-ASCII homoglyphs, and letters used as digits.
    Transducer(
        re.compile(ESCAPE_PATTERN), lambda escaped: html.unescape(unquote(escaped))
    ),
    Transducer(re.compile(r"[^\x00-\x7F\u00C0-\u00FF]"), plain_character),
    Transducer(
        re.compile(HOMOGLYPH_NUMBER_PATTERN),
        lambda number: number.translate(DIGIT_HOMOGLYPHS),
    ),
    # Spelled-out numbers. "oh" is read as zero except at the start.
    Transducer(
        re.compile(
            rf"{NUMBER_START_PATTERN}{DIGIT_GROUP_PATTERN}(?:[ -]{DIGIT_GROUP_PATTERN})*+"
        ),
        _words_to_digits,
    ),
    # Symbols. A bare "at" is treated as prose unless an obfuscated domain follows or it is uppercase in lowercase text.
    Transducer(
        _compile_ignore_case(rf" @ (?:[a-z0-9-]++ \. )+(?={TLD_PATTERN})"),
        lambda spaced: spaced.replace(" ", ""),
    ),
    Transducer(
        re.compile(rf" AT (?<=[a-z0-9] AT )(?=(?:[a-z0-9-]++\.)+{TLD_PATTERN})"),
        _decode_symbol,
    ),
    Transducer(
        _compile_ignore_case(
            rf" (?:at (?={OBFUSCATED_DOMAIN_PATTERN})|@ (?=[a-z0-9]))"
        ),
        _decode_symbol,
    ),
    Transducer(
        _compile_ignore_case(r" ?[(\[{<] ?(?:at|dot|@|\.) ?[)\]}>] ?|_(?:at|dot)_"),
        _decode_symbol,
    ),
    Transducer(
        _compile_ignore_case(
            r" (?:dot (?=[a-z0-9])|(?<=[0-9] )dash (?=[0-9]))|\bplus (?=[0-9])"
        ),
        _decode_symbol,
    ),
)


def normalise(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> NormalisedText:
    """Apply the transducers to ``text`` in order, recording their edits."""
    history = []
    for transducer in transducers:
        text, edits = transducer.apply(text)
        history.append(edits)
    return NormalisedText(text, history)


def _source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the source span that produced the character at ``offset``."""
    index = bisect_right(edits, offset, key=attrgetter("start"))
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = edit.source_end + offset - edit.end
    return source_offset, source_offset + 1
