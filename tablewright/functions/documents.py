"""Strict, typed JSON parsing. Malformed documents return null and never raise.

Spark's parser also treats documents that exceed its limits as malformed: numbers of more than
1,000 digits, about 1,000 levels of nesting, and keys of more than 50,000 characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tags a number passed through ``from_json`` as a string to preserve its original formatting.
_NUMBER_MARKER = "tablewright-number-5f0c9e7b:"
_REFORMATTED_NUMBER_PATTERN = r"[0-9](?:[.eE]|[0-9]{18})|-0"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into variant ``output_col``; null unless exactly one valid JSON object.

    Duplicate keys resolve to the last value. Spark only supports this through a session config,
    which this function enables. Spark's parser also ignores trailing content after the first
    value, so the text is wrapped in an array and accepted only if its hash is the next element.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    starts_with_brace = F.btrim(json_col, F.lit(" \t\r\n")).startswith("{")
    return (
        df.withColumn(
            "_sealed", F.when(starts_with_brace, F.try_parse_json(wrapped_json))
        )
        .withColumn(
            output_col, F.when(is_single_value, variant_at(F.col("_sealed"), "$[0]"))
        )
        .drop("_sealed")
    )


def variant_at(document: Column, path: str) -> Column:
    """Extract the variant at a path like '$.plan.node'; SQL null only if the member is missing."""
    return F.try_variant_get(document, path, "variant")


def string_at(document: Column, path: str) -> Column:
    return _typed_value_at(document, path, "STRING", "string")


def int_at(document: Column, path: str) -> Column:
    """Extract a 32-bit integer literal; values such as 2.0 and "2" return null."""
    return _typed_value_at(document, path, "BIGINT", "int")


def boolean_at(document: Column, path: str) -> Column:
    return _typed_value_at(document, path, "BOOLEAN", "boolean")


def length_at(document: Column, path: str) -> Column:
    return F.array_size(F.try_variant_get(document, path, "array<variant>"))


def expand_members(df: DataFrame, json_col: str, member_name: str) -> DataFrame:
    """Explode the object ``member_name`` in ``json_col`` into ``key`` and ``value`` rows.

    Strings are unescaped and other values keep their JSON text without whitespace. A variant
    sorts nested keys and reformats some numbers, so affected documents are parsed again.
    """
    members = F.try_variant_get(
        "_document", f'$["{member_name}"]', "map<string,string>"
    )
    has_nested_object = F.exists(
        F.map_values("_members"), lambda value: value.contains("{")
    )
    needs_reparse = F.col("_members").isNotNull() & (
        F.col(json_col).rlike(_REFORMATTED_NUMBER_PATTERN) | has_nested_object
    )
    entries = F.when(
        needs_reparse, _extract_raw_members(F.col(json_col), member_name)
    ).otherwise(F.map_entries("_members"))
    parsed_df = with_json_object(df, json_col, "_document").withColumn(
        "_members", members
    )
    return parsed_df.select(*df.columns, F.inline(entries))


def _extract_raw_members(json_text: Column, member_name: str) -> Column:
    """Extract an object's last entry per key from valid JSON, preserving number formatting."""

    def upsert_entry(acc: Column, entry: Column) -> Column:
        value = F.regexp_replace(entry["value"], f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
        other_entries = F.filter(acc, lambda other: other["key"] != entry["key"])
        return F.array_append(other_entries, entry.withField("value", value))

    tagged_json = F.regexp_replace(
        json_text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    member_json = F.from_json(tagged_json, f"`{member_name}` string")[member_name]
    empty_entries = F.array().cast("array<struct<key:string,value:string>>")
    return F.aggregate(
        F.map_entries(F.from_json(member_json, "map<string,string>")),
        empty_entries,
        upsert_entry,
    )


def _typed_value_at(
    document: Column, path: str, variant_type: str, sql_type: str
) -> Column:
    """Extract a value only if it has ``variant_type``; ``variant_get`` alone coerces types."""
    has_expected_type = F.schema_of_variant(variant_at(document, path)) == variant_type
    return F.when(has_expected_type, F.try_variant_get(document, path, sql_type))
