"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.expressions import locate_all


@dataclass(frozen=True)
class Detector:
    """Detects one ``kind`` of PII as the leftmost matches of ``pattern`` that pass ``is_valid``.

    ``marker`` is a cheap prefilter pattern that every match must contain; texts without it are
    skipped. ``canonical`` normalizes different representations of an entity to the same value.
    """

    kind: str
    pattern: str
    marker: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower

    def find(self, text: Column) -> Column:
        def to_span(match: Column) -> Column:
            entity = F.concat(F.lit(f"{self.kind}:"), self.canonical(match["value"]))
            return F.struct(
                F.lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                entity.alias("entity"),
            )

        matches = F.filter(
            locate_all(text, self.pattern), lambda m: self.is_valid(m["value"])
        )
        return F.when(text.rlike(self.marker), F.transform(matches, to_span)).otherwise(
            F.array()
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return F.coalesce(octet.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(value, r"\."), is_valid_octet)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda a, b: a + b
    )
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _build_run_pattern(char_class: str) -> str:
    """Build a regex like ``char_class+`` that does not retry a failed run at every offset."""
    return rf"(?:\G|(?<!{char_class})){char_class}++"


# Repeated groups are possessive: Java recurses on greedy ones and overflows the stack on long runs.
DETECTORS = (
    Detector(
        "email",
        _build_run_pattern("[A-Za-z0-9._%+-]")
        + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip",
        _build_run_pattern("[0-9]") + r"(?:\.[0-9]++){3}",
        r"\.[0-9]",
        _is_ip_address,
    ),
    Detector(
        "card", r"[0-9](?:[ -]?+[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone_number, _extract_digits
    ),
)


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return PII matches as an array of structs of ``kind``, ``start``, ``end`` and ``entity``.

    Matches are ordered by detector, then by start. Positions are code point offsets, and ``end``
    is exclusive. Matches of different kinds may overlap. Null text has no matches.
    """
    return F.concat(*[detector.find(text) for detector in detectors])
