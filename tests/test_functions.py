"""Tests for column function edge cases that the DuckDB comparisons do not cover."""

import json
import zoneinfo
from datetime import datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions import documents, numbers, text, times
from tests.support import assert_rows, create_dataframe

json_strings = st.text('a1-"\\ё ', max_size=4)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | json_strings,
    lambda children: st.lists(children)
    | st.dictionaries(st.text("ba.1", max_size=2), children),
    max_leaves=6,
)


def apply_to_values(spark, column_fn, *values, kind="string") -> list:
    df = create_dataframe(spark, f"v {kind}", zip(values)).select(column_fn(F.col("v")))
    return [result for (result,) in df.collect()]


def expand_json_members(spark, *json_docs):
    df = create_dataframe(spark, "n int, doc string", enumerate(json_docs))
    return documents.expand_members(df, "doc", "m").drop("doc")


@given(
    st.lists(
        st.dictionaries(st.text('k."', max_size=2), json_values),
        min_size=20,
        max_size=30,
    )
)
def test_expanded_members_match_python_json(spark, objects):
    def serialize(value):
        is_null_or_string = value is None or isinstance(value, str)
        return (
            value
            if is_null_or_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    assert_rows(
        expand_json_members(
            spark, *[json.dumps({"m": obj}, indent=1) for obj in objects]
        ),
        [
            (n, key, serialize(value))
            for n, obj in enumerate(objects)
            for key, value in obj.items()
        ],
    )


def test_preserves_json_number_formatting(spark):
    large_int_doc = json.dumps({"m": {"c": 9**50}})
    result_df = expand_json_members(
        spark, '{"m": {"a": 1.50, "b": [ -0, 1E+2 ]}}', large_int_doc
    )
    assert_rows(
        result_df, [(0, "a", "1.50"), (0, "b", "[-0,1E+2]"), (1, "c", str(9**50))]
    )


def test_parses_only_strict_json_objects(spark):
    # Synthetic documents that are intentionally malformed.
    malformed_docs = [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        "{a:1}",
        "{} //",
        "{}]",
        "{},{}",
    ]
    df = create_dataframe(spark, "doc string", zip([*malformed_docs, "\n{}\n"]))
    parsed_df = documents.with_json_object(df, "doc", "object")
    assert_rows(parsed_df.where("object IS NOT NULL").select("doc"), [("\n{}\n",)])


def test_long_strings_do_not_overflow_regex_stack(spark):
    statement = "IN (" + "1, " * 100_000 + "'a'" * 100_000 + ")"
    assert apply_to_values(spark, text.sql_shape, statement) == ["in (?)"]
    long_text = '\\"a' * 100_000
    document = json.dumps({"m": {"k": long_text}, "fraction": 0.5})
    assert_rows(expand_json_members(spark, document), [(0, "k", long_text)])


def test_unicode_and_ascii_case_conversion(spark):
    assert apply_to_values(spark, text.unicode_upper, "ßi") == ["SSI"]
    assert apply_to_values(spark, text.unicode_lower, "ΟΔΟΣ I") == ["οδος i"]
    assert apply_to_values(spark, text.ascii_lower, "ЁZ", "AZ") == ["Ёz", "az"]


def test_accepts_all_iana_time_zones_and_rejects_others(spark):
    def to_local_time(zone_name):
        utc_noon = times.timestamp_literal("2024-01-15 12:00:00")
        return F.when(
            times.is_zone_name(spark, "v"), times.utc_to_zone(utc_noon, zone_name)
        )

    zone_names = sorted(zoneinfo.available_timezones() - {"localtime"})
    utc_noon = datetime.fromisoformat("2024-01-15 12:00Z")
    expected = [
        utc_noon.astimezone(zoneinfo.ZoneInfo(name)).replace(tzinfo=None)
        for name in zone_names
    ]
    assert apply_to_values(spark, to_local_time, *zone_names) == expected
    assert (
        apply_to_values(
            spark, to_local_time, "PST", "+03:00", "utc", "Z", "SystemV/EST5"
        )
        == [None] * 5
    )


def test_floor_time_rounds_pre_epoch_timestamps_down(spark):
    def format_hour(timestamp):
        return times.format_time(
            times.floor_time(timestamp, timedelta(hours=1)), "d MMM yyyy, HH:mm"
        )

    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert apply_to_values(
        spark, format_hour, pre_epoch, None, kind="timestamp_ntz"
    ) == ["31 Dec 1969, 23:00", None]


def test_weighted_mean_excluding_lowest_supports_rollup(spark):
    df = create_dataframe(
        spark, "g int, v int, w int", [(1, 0, 1), (1, 0, 3), (1, 90, 2), (2, 30, 1)]
    )
    mean = numbers.weighted_mean_excluding_lowest(F.col("v"), F.col("w"))
    assert_rows(df.rollup("g").agg(mean), [(1, 60.0), (2, 30.0), (None, 52.5)])
