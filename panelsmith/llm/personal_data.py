"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

Each text is scanned as is, then again after transducers have normalised homoglyphs, spelled-out
digits and obfuscated symbols (see :mod:`panelsmith.llm.disguises`). Matches from the second pass are
mapped back to offsets in the original text. No shuffle is required.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    greatest,
    make_valid_utf8,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from panelsmith.llm.disguises import normalise

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of ``pattern`` and keeps those that pass ``valid``.

    ``search`` is the same pattern, but it never starts partway through a run of prefix characters.
    This keeps the scan linear on long runs that contain no match.
    """

    pattern: re.Pattern[str]
    search: re.Pattern[str]
    valid: Callable[[str], bool]

    @classmethod
    def of(
        cls, prefix_class: str, suffix_pattern: str, validator: Callable[[str], bool]
    ) -> Detector:
        """Build a detector for one or more ``prefix_class`` characters followed by ``suffix_pattern``."""
        return cls(
            re.compile(f"{prefix_class}++{suffix_pattern}"),
            re.compile(
                f"{prefix_class}(?<!{prefix_class}{{2}}){prefix_class}*+{suffix_pattern}"
            ),
            validator,
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each valid match. Invalid matches are skipped entirely."""
        end = 0
        while match := self.pattern.match(text, end) or self.search.search(text, end):
            end = match.end()
            if self.valid(match[0]):
                yield match.span()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet) < 3 or len(octet) == 3 and octet <= "255"
        for octet in (p.lstrip("0") for p in text.split("."))
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DETECTORS = {
    "email": Detector.of(
        r"[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool
    ),
    "ip": Detector.of(r"[0-9]", r"(?:\.[0-9]++){3}", _is_ip_address),
    "card": Detector.of(r"[0-9]", r"(?:[ -][0-9]++)*+", _is_card_number),
    "phone": Detector(
        PHONE_PATTERN, PHONE_PATTERN, lambda text: 9 <= len(_extract_digits(text)) <= 15
    ),
}


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, disguised)`` for each PII match, in ``DETECTORS`` order and then by offset."""
    normalised, spans = normalise(text), []
    for kind, detector in DETECTORS.items():
        plain_spans = list(detector.spans(text))
        normalised_spans = (
            detector.spans(normalised.text) if normalised.text != text else ()
        )
        obfuscated_spans = {
            span
            for offsets in normalised_spans
            if not _is_contained(span := normalised.source_span(*offsets), plain_spans)
        }
        spans += [
            (kind, *span, span in obfuscated_spans)
            for span in sorted([*plain_spans, *obfuscated_spans])
        ]
    return spans


def personal_data_spans(text: Column) -> Column:
    """Return an array column with ``kind``, ``start``, ``end`` and ``disguised`` for each PII match in the full text.

    Offsets are in code points, and ends are exclusive. Card numbers have 13 to 19 digits and pass the Luhn check,
    phone numbers have a plus sign and 9 to 15 digits, and IP octets are at most 255. Plain spans are always
    kept; an obfuscated span is added unless a plain span of the same kind contains it. Spans may overlap.
    Each row is scanned independently, regardless of its other columns, and null text is treated as empty.
    """

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    def find_personal_data(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text.as_py() or "") for text in texts], SPANS_TYPE)

    return find_personal_data(make_valid_utf8(text))


def redact_personal_data(docs_df: DataFrame) -> DataFrame:
    """Replace each span that :func:`personal_data_spans` finds in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null text stays null; all rows and other columns are preserved.
    """
    text = col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(
            text, (acc["end"] + 1).cast("int"), (span["start"] - acc["end"]).cast("int")
        )
        redacted_segment = when(
            span["start"] >= acc["end"],
            format_string("%s[%s]", preceding_text, upper(span["kind"])),
        )
        end = greatest(acc["end"], span["end"])
        return struct(
            concat_ws("", acc["text"], redacted_segment).alias("text"), end.alias("end")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["text"], substr(text, (acc["end"] + 1).cast("int")))

    def to_sortable_span(span: Column) -> Column:
        return struct(*[span[name].alias(name) for name in ("start", "end", "kind")])

    spans_df = docs_df.select(
        struct("*").alias("row"), personal_data_spans(col("text")).alias("spans")
    )
    initial_acc = expr("struct('' AS text, 0L AS end)")
    redacted_text = aggregate(
        sort_array(transform("spans", to_sortable_span)),
        initial_acc,
        redact_span,
        append_remaining_text,
    )
    return spans_df.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _is_contained(span: tuple[int, int], disjoint_spans: list[tuple[int, int]]) -> bool:
    insertion_index = bisect_right(disjoint_spans, span[0], key=itemgetter(0))
    return insertion_index > 0 and span[1] <= disjoint_spans[insertion_index - 1][1]
