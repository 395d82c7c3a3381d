"""Locale-independent string functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[ \t\r\n]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; ``$`` would also accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the built-in ``lower`` as a fast path for pure ASCII input."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def unicode_lower(text: Column) -> Column:
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def unicode_upper(text: Column) -> Column:
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of spaces, tabs and non-breaking spaces to one space, then trim."""
    return F.trim(F.regexp_replace(text, r"[ \t\xa0]+", " "))


def sql_shape(sql: Column) -> Column:
    """Fingerprint SQL by masking literals, removing comments and normalizing case and whitespace.

    Each pattern starts with a simple character match so the regex engine can skip ahead quickly.
    """
    normalized = F.regexp_replace(sql, r"'[^']*+'(?:'[^']*+')*+", "?")
    normalized = ascii_lower(F.regexp_replace(normalized, r"--[^\n]*+", ""))
    normalized = F.regexp_replace(normalized, r"[0-9](?<![a-z_0-9][0-9])[0-9]*+", "?")
    normalized = F.regexp_replace(normalized, rf"{WHITESPACE_PATTERN}++", " ")
    normalized = F.regexp_replace(normalized, r"\?(?:(?:\.|, ?)\?)++", "?")
    return F.btrim(normalized, F.lit(" ;"))
