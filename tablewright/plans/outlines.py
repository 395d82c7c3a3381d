"""Lightweight SQL parsing that locates a statement's clauses without parsing its expressions."""

import re

from tablewright.storage.database import Database

COMMENT = r"--[^\n]*|/\*(?:/\*.*?\*/|.)*?\*/"
STRING_LITERAL = r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""


def mask_sql(sql: str) -> str:
    """Mask comments, string literals and parenthesized text, preserving character offsets."""

    def mask_token(match: re.Match) -> str:
        return match["name"] or (" " if match["comment"] else "'") * len(match[0])

    partially_masked = re.sub(
        rf"(?P<comment>{COMMENT})|{STRING_LITERAL}|(?P<name>`[^`]*`)",
        mask_token,
        sql,
        flags=re.DOTALL,
    )
    masked_chars, depth = [], 0
    for character in partially_masked:
        depth -= character == ")"
        masked_chars.append("_" if depth > 0 else character)
        depth += character == "("
    return "".join(masked_chars)


def extract_groups(sql: str, match: re.Match) -> dict[str, str]:
    """Return the original text of each named group in a match on masked SQL; empty if unmatched."""
    return {name: sql[slice(*match.span(name))].strip() for name in match.groupdict()}


def split_list(items: str) -> list[str]:
    return [
        items[slice(*match.span())] for match in re.finditer("[^,]+", mask_sql(items))
    ]


def bare_name(identifier: str) -> str:
    return identifier.strip().replace("`", "").lower()


def parse_identifiers(identifiers: str) -> list[str]:
    return list(map(bare_name, split_list(mask_sql(identifiers))))


def local_table_name(database: Database, identifier: str) -> str | None:
    """A table's name without its prefix, unless it belongs to another database."""
    *qualifiers, table = bare_name(identifier).split(".")
    database_name = (
        qualifiers[-1] if qualifiers else database.spark.catalog.currentDatabase()
    )
    return table if database_name == database.name else None
