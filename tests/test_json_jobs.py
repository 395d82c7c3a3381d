"""Tests for the JSON jobs against Python's parser, which is stricter than DuckDB's."""

import json

import pytest

from tablewright.course import nested
from tests.awkward import write_tables
from tests.support import assert_rows, connect_duckdb


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def only(expected_type: type, value):
    return value if type(value) is expected_type else None


def parse_json_object(text: str | None) -> dict | None:
    try:
        return only(dict, json.loads(text or ""))
    except json.JSONDecodeError:
        return None


def test_statement_details_match_python_parser(spark, data_dir):
    def extract_fields(document: dict | None) -> tuple:
        if document is None:
            return False, *[None] * 6
        plan = only(dict, document.get("plan")) or {}
        workers = only(int, plan.get("workers"))
        relations = only(list, document.get("relations"))
        return (
            True,
            only(str, plan.get("node")),
            workers if workers is not None and -(2**31) <= workers < 2**31 else None,
            None if relations is None else len(relations),
            only(str, relations[0]) if relations else None,
            only(bool, document.get("cached")),
            "cached" in document,
        )

    log_rows = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT statement_id, details FROM statement_log")
        .fetchall()
    )
    expected = [
        (statement_id, *extract_fields(parse_json_object(text)))
        for statement_id, text in log_rows
    ]
    assert_rows(nested.statement_details(spark, data_dir), expected)


def test_transcripts_match_python_compact_json(spark, data_dir):
    for _, text in nested.transcripts(spark, data_dir).collect():
        assert text == json.dumps(
            json.loads(text), separators=(",", ":"), ensure_ascii=False
        )


def test_objects_exceeding_spark_parser_limits_are_treated_as_malformed(
    spark, tmp_path
):
    def make_documents(size: int) -> list[str]:
        values = ["9" * size, "[" * size + "]" * size, json.dumps({"n" * 50 * size: 1})]
        return [f'{{"a": {value}}}' for value in values]

    log_rows = [
        {"statement_id": n, "details": doc}
        for n, doc in enumerate(make_documents(900) + make_documents(1100))
    ]
    result_df = nested.statement_details(
        spark, write_tables(tmp_path, {"statement_log": log_rows})
    )
    assert_rows(
        result_df.select("statement_id", "is_object"), [(n, n < 3) for n in range(6)]
    )
