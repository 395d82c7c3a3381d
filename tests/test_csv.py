"""Test strict CSV loads and lossless exports."""

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tablewright.course.coursework import publish_gradebook
from tablewright.schemas import SchemaError
from tablewright.sources.csv_export import CsvExport
from tablewright.sources.csv_load import load_lines, parse_lines, read_lines
from tests.support import assert_rows, create_dataframe, local_path, settings

texts = st.none() | st.text(alphabet=',"\\N \t\r\n#ё🦉\x00\ufeff', max_size=5)


@given(st.lists(st.tuples(texts, texts), min_size=60, max_size=120))
@example([(None, None), ("", ""), ("\\N", '""'), ("\r\n", "\r"), ("x" * 100_000, " ")])
@example([])
def test_export_round_trips_arbitrary_strings(spark, tmp_path_factory, rows):
    export = CsvExport(spark, tmp_path_factory.mktemp("export"))
    export.write(create_dataframe(spark, "a string, b string", rows))
    assert_rows(export.read(), rows)


def test_single_column_export_preserves_null_and_blank_rows(spark, tmp_path):
    rows = [(None,), ("",), (" ",), (None,), ("a",)]
    export = CsvExport(spark, tmp_path)
    export.write(create_dataframe(spark, "a string", rows))
    assert_rows(export.read(), rows)


def test_export_is_readable_by_standard_csv_reader(spark, tmp_path):
    export = CsvExport(spark, tmp_path)
    export.write(
        create_dataframe(spark, "a string, b int", [('say "ё",\r\n\\', 1)]).coalesce(1)
    )
    [path] = local_path(export.folder).glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [["a", "b"], ['say "ё",\r\n\\', "1"]]


def test_only_successful_export_replaces_previous_files(spark, tmp_path):
    export = CsvExport(spark, tmp_path)
    export.write(spark.range(2))
    previous_dir = export.folder
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export.write(spark.range(2).selectExpr("1 DIV id AS id"))
    assert_rows(CsvExport(spark, tmp_path).read(), [(0,), (1,)])
    export.write(spark.range(5, 6))
    assert_rows(CsvExport(spark, tmp_path).read(), [(5,)])
    assert not previous_dir.exists()


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    (tmp_path / "b +.csv").write_text("".join(f"{n}\n" for n in range(3, 200)))
    (tmp_path / "a.csv").write_bytes("\ufeff1\r\n2".encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines = read_lines(spark, str(tmp_path))
    assert_rows(
        lines, [(n, "a.csv" if n < 3 else "b +.csv", str(n)) for n in range(1, 200)]
    )


def test_load_enforces_types_and_quarantines_invalid_lines(spark, store):
    schema = StructType.fromDDL(
        "a bigint, b decimal(3,1), c double, d date, e timestamp_ntz"
    )
    valid_line = "9000000000,1.25,-1e3,2024-02-29,2024-03-10 02:30:00.5"
    invalid_lines = [
        ",,,,",
        "1.0,,,,",
        "1,100,,,",
        "1,,NaN,,",
        "1,,,2024,",
        "1,,,,2024-03-10",
    ]
    rows = [
        (n, "f.csv", line)
        for n, line in enumerate([valid_line, "1,2", *invalid_lines, "a,b,c,d,e"])
    ]
    lines = create_dataframe(
        spark, "line_id bigint, file_name string, raw_line string", rows
    )
    load_lines(store, "t", lines, schema, required=["a"])
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    assert_rows(
        store.read("t"),
        [(0, 9 * 10**9, Decimal("1.3"), -1e3, date(2024, 2, 29), timestamp)],
    )
    assert_rows(
        store.read("t_quarantine"),
        [(*rows[1], "malformed"), *[(*line, "bad_value") for line in rows[2:-1]]],
    )


def test_rejects_nested_types(spark):
    with pytest.raises(SchemaError, match="array<int>"):
        parse_lines(
            create_dataframe(spark, "raw_line string", []),
            StructType.fromDDL("a array<int>"),
        )


@pytest.mark.parametrize("job", [publish_gradebook])
def test_job_rerun_leaves_single_export(spark, small_dir, tmp_path, job):
    for _ in range(2):
        job(spark, small_dir, str(tmp_path))
    assert len({path.parent for path in tmp_path.rglob("*.csv")}) == 1


def test_export_from_another_process_is_listed_as_unused_but_not_deleted(
    spark, tmp_path
):
    (tmp_path / "export_earlier").mkdir()
    (tmp_path / "_published").mkdir()
    (tmp_path / "_published" / "000000000001.json").write_text(
        '{"folder": "export_earlier"}'
    )
    export = CsvExport(spark, tmp_path)
    export.write(spark.range(1))
    assert list(map(local_path, export.unused_folders())) == [
        tmp_path / "export_earlier"
    ]
