"""Tests that database dumps are self-contained and that incomplete dumps restore nothing."""

import pytest

from tablewright.cli import main
from tablewright.plans.scripts import ScriptError, run_scripts
from tablewright.storage.database import Database
from tablewright.storage.dumps import MANIFEST, DumpError, restore_database
from tests.support import assert_rows


@pytest.fixture
def dump(database, save_scripts, tmp_path):
    script = f"""
        CREATE TABLE t (n INT, tags MAP<STRING, INT>, at TIMESTAMP_NTZ, part STRING)
        USING parquet PARTITIONED BY (part);
        INSERT INTO t SELECT 1, map(' ё', NULL), TIMESTAMP_NTZ '2024-03-10 02:30:00.000001', 'a'
        FROM range(2);
        INSERT INTO t VALUES (NULL, NULL, NULL, NULL);
        CREATE TABLE empty (n INT);
        ALTER TABLE t ADD CONSTRAINT small CHECK (n < 10);
        CREATE FUNCTION twice(n INT) RETURN 2 * n;
        CREATE VIEW z (doubled) AS SELECT twice(n) AS n FROM {database.name}.t;
        CREATE VIEW a AS SELECT sum(doubled) AS total, '{database.name}.t' AS origin FROM z;
    """
    run_scripts(database, save_scripts(job=script))
    database_args = [
        "--database",
        database.name,
        "--location",
        str(tmp_path / "it's kept"),
    ]
    main(["dump", str(tmp_path / "dump"), *database_args])
    return tmp_path / "dump"


@pytest.fixture
def target(spark, database, tmp_path) -> Database:
    return Database(spark, f"{database.name}_copy", tmp_path / "elsewhere")


def test_restores_all_objects_under_new_database_name(
    database, dump, target, save_scripts
):
    dtypes = database.read("t").dtypes
    rows = database.read("t").orderBy("n").collect()
    database.reset()
    restore_database(target, dump)
    assert target.names() == ["a", "empty", "t", "z"] and list(target.routines()) == [
        "twice"
    ]
    assert (target.read("t").dtypes, target.read("t").orderBy("n").collect()) == (
        dtypes,
        rows,
    )
    assert target.details("t")["partition_columns"] == ["part"]

    insert_sql = "INSERT INTO t VALUES ({}, NULL, NULL, 'b'); FROM a"
    with pytest.raises(ScriptError, match="small"):
        run_scripts(target, save_scripts(job=insert_sql.format(10)))
    result_df = run_scripts(target, save_scripts(job=insert_sql.format(9)))
    assert_rows(result_df, [(22, f"{database.name}.t")])
    with pytest.raises(ValueError, match="not empty"):
        restore_database(target, dump)


@pytest.mark.parametrize("lost", [MANIFEST, "tables/t/*.parquet"])
def test_rejects_incomplete_dump(dump, target, lost):
    next(dump.glob(lost)).unlink()
    with pytest.raises(DumpError):
        restore_database(target, dump)
    assert target.names() == [] and target.routines() == {}
