"""Tests for ad hoc queries, named databases and SQL script directories."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.operators.changes import delete
from tablewright.parallel import run_concurrently
from tablewright.plans.queries import named_tables, query_folder, query_tables
from tablewright.plans.scripts import ScriptError, run_scripts, split_statements
from tablewright.storage.database import Database
from tests.support import assert_rows, create_dataframe, run_command


@pytest.mark.parametrize(
    ("script", "expected"),
    [
        ("select 2+3", ["select 2+3"]),
        ("a;\r\n;b;\n", ["a", "b"]),
        ("-- only; a comment\n/* and; another */", []),
        ("-- it's first\na; b -- last;", ["a", "b -- last;"]),
        (r"a ';\';', ';'';'; b", [r"a ';\';', ';'';'", "b"]),
        (r"a r'\'; b ';'", [r"a r'\'", "b ';'"]),
        ('a ";" `;`; b', ['a ";" `;`', "b"]),
        ("a /* x /* y; */ z; */; b", ["a /* x /* y; */ z; */", "b"]),
        ("beginning; begin a; b; end;", ["beginning", "begin a; b; end;"]),
    ],
)
def test_split_statements(script, expected):
    assert split_statements(script) == expected


def test_parameter_binding_prevents_sql_injection(spark, small_dir):
    sql = "SELECT count(*), :name FROM region WHERE r_name = :name"
    payload = "x' OR '1' = '1"
    assert_rows(query_folder(spark, small_dir, sql, {"name": payload}), [(0, payload)])


@pytest.mark.parametrize(
    ("sql", "message"),
    [("SELECT * FROM nowhere", "nowhere"), ("SELECT :absent", "absent")],
)
def test_error_identifies_unknown_table_or_parameter(spark, small_dir, sql, message):
    with pytest.raises(AnalysisException, match=message):
        query_folder(spark, small_dir, sql)


def test_existing_temp_views_are_ignored_and_preserved(
    spark, small_dir, database, save_scripts
):
    sql = "SELECT count(*) FROM region"
    with named_tables(spark, {"region": spark.range(99)}):
        assert_rows(query_folder(spark, small_dir, sql), [(5,)])
        assert_rows(run_scripts(database, save_scripts(a=sql), small_dir), [(5,)])
        assert_rows(spark.sql(sql), [(99,)])
    assert not spark.catalog.tableExists("region")
    assert spark.catalog.currentDatabase() == "default"


def test_concurrent_queries_can_bind_same_name_to_different_tables(spark):
    def count_rows(size: int) -> int:
        return query_tables(spark, {"t": spark.range(size)}, "FROM t").count()

    sizes = list(range(16))
    assert (
        run_concurrently(spark, [partial(count_rows, size) for size in sizes]) == sizes
    )


def test_scripts_run_in_filename_order_and_can_be_rerun(database, save_scripts):
    scripts_dir = save_scripts(
        b="INSERT INTO t VALUES ('да; нет');\r\nSELECT word, 2+3 FROM t -- конец",
        a="\ufeffDROP TABLE IF EXISTS t; CREATE TABLE t (word STRING);",
    )
    for _ in range(2):
        assert_rows(run_scripts(database, scripts_dir), [("да; нет", 5)])


def test_job_config_does_not_leak_into_session(spark, database, save_scripts):
    script = "SET TIME ZONE 'Asia/Tokyo'; SET course.term = spring; SELECT current_timezone()"
    original_conf = spark.conf.getAll
    assert_rows(run_scripts(database, save_scripts(a=script)), [("Asia/Tokyo",)])
    assert spark.conf.getAll == original_conf


def test_job_resumes_from_failed_statement(database, save_scripts):
    insert_template = "INSERT INTO t VALUES (100); INSERT INTO t SELECT 6 DIV id FROM range({}, 4, 1, 4)"
    scripts_dir = save_scripts(
        a="CREATE TABLE t (n BIGINT)",
        b=insert_template.format(0),
        c="CREATE VIEW v AS FROM t; FROM v",
    )
    with pytest.raises(ScriptError, match="b.sql: statement 2"):
        run_scripts(database, scripts_dir)
    assert_rows(database.read("t"), [(100,)])
    assert "v" not in database

    save_scripts(b=insert_template.format(1))
    assert_rows(run_scripts(database, scripts_dir), [(100,), (6,), (3,), (2,)])


@pytest.mark.parametrize("following", ["", "SELECT 1"])
def test_query_runtime_error_stops_job(database, save_scripts, following):
    with pytest.raises(ScriptError) as exc_info:
        run_scripts(
            database, save_scripts(a="SELECT 1 DIV id FROM range(2)", b=following)
        )
    assert exc_info.value.script == "a.sql"


def test_resume_restores_session_state(database, save_scripts):
    setup_sql = """
        DECLARE counter INT DEFAULT 0; SET VAR counter = counter + 1;
        CREATE TEMP VIEW twice AS SELECT 10; DROP VIEW twice; CREATE TEMP VIEW twice AS SELECT 20;
    """
    with pytest.raises(ScriptError):
        run_scripts(database, save_scripts(a=setup_sql, b="SELEC"))
    assert_rows(
        run_scripts(database, save_scripts(b="SELECT counter, * FROM twice")), [(1, 20)]
    )


def test_modifying_completed_statements_requires_restart(database, save_scripts):
    with pytest.raises(ScriptError):
        run_scripts(database, save_scripts(a="SELECT 1", b="SELEC 2"))
    scripts_dir = save_scripts(a="SELECT 11", b="SELECT 2")
    with pytest.raises(ScriptError, match="a.sql: the finished part"):
        run_scripts(database, scripts_dir)
    assert_rows(run_scripts(database, scripts_dir, restart=True), [(2,)])


@pytest.mark.parametrize(
    "sql", ["INSERT OVERWRITE source SELECT 9", "TRUNCATE TABLE source"]
)
def test_scripts_cannot_write_to_input_tables(
    spark, database, save_scripts, tmp_path, sql
):
    spark.range(3).write.parquet(f"{tmp_path}/data/source.parquet")
    with pytest.raises(ScriptError):
        run_scripts(database, save_scripts(a=sql), f"{tmp_path}/data")
    database.reset()
    assert spark.read.parquet(f"{tmp_path}/data/source.parquet").count() == 3


def test_reset_removes_tables_and_files_only_from_target_database(
    spark, database, tmp_path
):
    df = create_dataframe(
        spark,
        "a decimal(4,2), b array<int>, c timestamp_ntz",
        [(None, [1, None], None)],
    )
    other_database = Database(spark, f"{database.name}_2", tmp_path / "it's kept")
    for target in (database, other_database):
        target.save({"t": df})
    for _ in range(2):
        assert database.reset() == []
    assert "t" not in database
    assert not list((tmp_path / "it's kept" / database.name).rglob("*.parquet"))
    assert other_database.read("t").dtypes == df.dtypes
    assert other_database.read("t").collect() == df.collect()


def test_sql_created_table_can_be_overwritten_from_itself(
    spark, database, save_scripts
):
    script = "CREATE TABLE t AS FROM range(3); CREATE VIEW v AS FROM t"
    run_scripts(database, save_scripts(a=script))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        database.replace("t", database.read("t").selectExpr("1 DIV id AS id"))
    database.replace("t", delete(database.read("t"), F.col("id") == 1))
    assert_rows(database.read("v"), [(0,), (2,)])
    with pytest.raises(ValueError, match="not a Parquet table"):
        database.replace("v", spark.range(1))


def test_rejects_database_name_registered_at_another_location(
    spark, database, tmp_path
):
    for name in (database.name, "default"):
        with pytest.raises(ValueError, match="another database"):
            Database(spark, name, tmp_path / "elsewhere")


def test_resume_in_new_process_restores_tables_views_and_variables(
    database, save_scripts, tmp_path
):
    scripts_dir = save_scripts(
        a="""
            CREATE TABLE t (n INT, part INT) USING parquet PARTITIONED BY (part);
            INSERT INTO t VALUES (4000, 1);
            CREATE VIEW z_inner AS SELECT n FROM t;
            CREATE VIEW a_outer AS SELECT sum(n) AS total FROM z_inner;
            DECLARE extra INT DEFAULT 20;
            CREATE FUNCTION IF NOT EXISTS less(x INT) RETURNS INT RETURN x - 1;
            CREATE TEMPORARY VIEW one AS SELECT less(2) AS n;
        """,
        b="INSERT INTO missing VALUES (300, 2)",
        c="SELECT total + extra + (FROM one) FROM a_outer",
    )
    with pytest.raises(ScriptError):
        run_scripts(database, scripts_dir)
    save_scripts(b="INSERT INTO t VALUES (300, 2)")
    database_args = [
        "--database",
        database.name,
        "--location",
        str(tmp_path / "it's kept"),
    ]
    result = run_command("scripts", scripts_dir, *database_args)
    assert "4321" in result.stdout, result.stderr


def test_script_directories_with_same_name_track_progress_separately(
    database, tmp_path
):
    for parent, script in (("a", "SELECT 1; SELEC"), ("b", "SELECT 2; SELECT 3")):
        (tmp_path / parent / "sql").mkdir(parents=True)
        (tmp_path / parent / "sql" / "job.sql").write_text(script)
    with pytest.raises(ScriptError):
        run_scripts(database, f"{tmp_path}/a/sql")
    assert_rows(run_scripts(database, f"{tmp_path}/b/sql"), [(3,)])
