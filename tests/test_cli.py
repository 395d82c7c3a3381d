"""Test the CLI in-process, using the test Spark session."""

import pytest

from tablewright.cli import main
from tablewright.sources.csv_export import CsvExport
from tests.support import assert_rows


def test_sql_binds_numeric_and_string_parameters(spark, small_dir, tmp_path):
    query = "SELECT count(*) + :more AS n, :label AS label FROM region"
    main(
        [
            "sql",
            small_dir,
            query,
            "-p",
            "more=2",
            "-p",
            "label=a=b",
            "--csv",
            str(tmp_path),
        ]
    )
    assert_rows(CsvExport(spark, tmp_path).read(), [(7, "a=b")])


def test_error_names_failed_script_and_reset_clears_progress(spark, tmp_path):
    (tmp_path / "first.sql").write_text("CREATE TABLE t (n INT); SELECT nonsense")
    database_args = ["--database", "command_line", "--location", str(tmp_path / "db")]
    for _ in range(2):
        with pytest.raises(SystemExit, match="error: first.sql: statement 2"):
            main(["scripts", str(tmp_path), *database_args])
        main(["reset", *database_args])
        assert not spark.catalog.tableExists("command_line.t")


def test_load_csv_prints_rejected_lines(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("n\n1\neleven\n")
    target_args = ["--store", str(tmp_path / "store"), "--table", "numbers"]
    main(["load-csv", str(tmp_path / "in"), *target_args, "--schema", "n int"])
    assert "eleven" in capsys.readouterr().out
    main(["sql", str(tmp_path / "store"), "SELECT sum(n) + 4000 AS total FROM numbers"])
    assert "4001" in capsys.readouterr().out


def test_jobs_are_listed_and_accept_parameters(spark, small_dir, capsys):
    main(["jobs"])
    assert "regional_revenue" in capsys.readouterr().out
    main(["job", "regional_revenue", small_dir, "-p", "first_year=2001"])
    output = capsys.readouterr().out
    assert " 2001|" in output and " 2000|" not in output
