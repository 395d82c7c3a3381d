"""Column expressions for text and spans that scale near-linearly with text length."""

from collections.abc import Callable
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression referenced directly inside a lambda would be re-evaluated for each element.
    """
    return F.transform(F.array(value), body)[0]


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is entirely ASCII."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running totals or maxima of an array of non-negative integers.

    Each pass doubles the stride, which avoids the quadratic cost of appending to a growing array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(acc, lambda value, i: combine(value, before(acc, i, stride)))

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def before(values: Column, index: Column, offset: Column | int = 1) -> Column:
    """Return ``values[index - offset]``, or 0 if that is before the start of the array."""
    return F.coalesce(F.get(values, index - offset), F.lit(0))


def locate_all(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` as structs of ``value``, ``start`` and ``end``.

    The pattern must not match the empty string. Positions are zero-based code point offsets, and
    ``end`` is exclusive.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(matches, prefix_scan(deltas, add), build_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def with_text_slicer(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Call ``body`` with a ``slice_text(start, end)`` function that slices ``text`` by code point.

    ``substring`` scans a string from the start on every call; a fixed-width encoding allows
    random access instead.
    """

    def apply_body(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(encoded, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``[start, end)`` spans and return them in sorted order."""

    def merge(starts: Column, max_ends: Column) -> Column:
        lower = F.filter(
            starts, lambda start, i: (i == 0) | (start > before(max_ends, i))
        )
        upper = F.filter(
            max_ends, lambda end, i: F.coalesce(F.get(starts, i + 1), end + 1) > end
        )
        return F.zip_with(
            lower, upper, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )

    max_ends = prefix_scan(F.sort_array(spans)["end"], F.greatest)
    return let(
        F.sort_array(spans["start"]), lambda a: let(max_ends, lambda b: merge(a, b))
    )
