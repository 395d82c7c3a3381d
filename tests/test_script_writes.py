"""Tests for table writes and constraint enforcement in SQL scripts."""

import pytest

from tablewright.plans.queries import named_tables
from tablewright.plans.scripts import ScriptError, run_scripts
from tests.support import assert_rows, run_command

PETS = """
    CREATE TABLE owners (id INT NOT NULL, name STRING);
    CREATE TABLE pets (id INT, owner INT, legs INT);
    INSERT INTO owners VALUES (1, 'a'), (2, 'b');
    ALTER TABLE pets ADD CONSTRAINT pet_key PRIMARY KEY (id);
    ALTER TABLE pets ADD CONSTRAINT even_legs CHECK (legs IN (0, 2, 4));
    ALTER TABLE pets ADD CONSTRAINT owned FOREIGN KEY (owner) REFERENCES owners (id);
    INSERT INTO pets VALUES (1, 1, 4), (2, NULL, NULL);
"""


@pytest.fixture
def run(database, save_scripts):
    return lambda script: run_scripts(database, save_scripts(job=script), restart=True)


def test_update_and_delete_read_pre_statement_values_and_prior_writes(run):
    result_df = run("""
        CREATE TABLE t (A INT, b INT, note STRING);
        INSERT INTO t VALUES (1, 2, NULL), (3, NULL, NULL), (5, 6, NULL), (7, 8, NULL);
        update `t` set a = b, -- swapped, where b is known
            `B` = a, note = ', x = 1 WHERE ('
        where b < (SELECT max(b) FROM t WHERE a IN (5, 7));
        DELETE FROM t WHERE b = 5 OR a IN (SELECT 7) -- a null keeps its row
        ;
        INSERT OVERWRITE t SELECT a * 10, b, note FROM t;
        UPDATE t SET note = coalesce(note, '') || '!';
        FROM t
    """)
    assert_rows(result_df, [(20, 1, ", x = 1 WHERE (!"), (30, None, "!")])


def test_rejected_write_reports_violations_and_leaves_tables_unchanged(database, run):
    run(PETS)
    expected_errors = {
        "INSERT INTO owners (name) VALUES ('c')": r"owners_not_null \(1 rows",
        "INSERT INTO pets VALUES (1, 9, 3), (3, 1, 2)": r"even_legs \(1.*owned \(1.*pet_key \(2",
        f"WITH n AS (SELECT NULL, 1, 2) INSERT INTO {database.name}.PETS FROM n": "pet_key",
        "INSERT OVERWRITE TABLE owners VALUES (2, 'b')": "owned",
        "UPDATE pets SET legs = legs + 1": "even_legs",
        "UPDATE pets SET legs = 4 DIV (id - 1)": "DIVIDE_BY_ZERO",
        "UPDATE owners SET id = id + 1": "owned",
        "DELETE FROM owners": "owned",
        "TRUNCATE TABLE owners": "owned",
        "DROP TABLE owners": "refer to owners",
        "ALTER TABLE owners RENAME TO people": "cannot be checked",
        "INSERT INTO IDENTIFIER('pets') VALUES (1, 1, 1)": "cannot be checked",
        "BEGIN INSERT INTO pets VALUES (1, 1, 1); END": "cannot be checked",
    }
    for statement, error_pattern in expected_errors.items():
        with pytest.raises(ScriptError, match=f"(?s)job.sql: .*{error_pattern}"):
            run(statement)
    assert database.names() == ["owners", "pets"]
    assert_rows(database.read("owners"), [(1, "a"), (2, "b")])
    assert_rows(database.read("pets"), [(1, 1, 4), (2, None, None)])


def test_update_and_delete_support_table_alias(run):
    result_df = run("""
        CREATE TABLE t AS FROM VALUES (1, 10), (1, 20), (2, 5), (2, NULL) AS v(k, n);
        DELETE FROM t low WHERE EXISTS (SELECT 1 FROM t WHERE t.k = low.k AND t.n > low.n);
        UPDATE t AS x SET x.n = (SELECT max(n) FROM t WHERE t.k = x.k) + 1 WHERE x.n IS NULL;
        FROM t
    """)
    assert_rows(result_df, [(1, 20), (2, 5), (2, 6)])
    with pytest.raises(ScriptError, match="n is assigned twice"):
        run("UPDATE t SET n = 1, t.N = 2")


def test_create_table_supports_column_and_table_constraints(database, run):
    run("""
        CREATE TABLE staff (
            id INT PRIMARY KEY, -- not UNIQUE, and no CHECK (false)
            boss INT REFERENCES staff,
            pay DECIMAL(6, 2) CONSTRAINT paid CHECK (pay > 0) DEFAULT 1 CHECK (pay < 100),
            tags MAP<STRING, STRUCT<a: INT NOT NULL, b: INT>> NOT NULL COMMENT 'a, UNIQUE',
            `unique` STRING NOT NULL,
            UNIQUE (boss, `unique`),
            CHECK (id != boss) -- nobody leads themselves
        ) USING parquet;
        CREATE TABLE IF NOT EXISTS staff (id INT CHECK (id > 5));
        INSERT INTO staff (id, boss, tags, `unique`)
        VALUES (1, NULL, map(), 'a'), (2, 1, map(), 'a')
    """)
    assert {
        constraint.name: constraint.condition or constraint.columns
        for constraint in database.constraints()
    } == {
        "staff_not_null": ["tags", "unique"],
        "staff_primary_key": ["id"],
        "staff_boss_foreign_key": ["boss"],
        "paid": "pay > 0",
        "staff_check": "pay < 100",
        "staff_boss_unique_unique": ["boss", "unique"],
        "staff_check_2": "id != boss",
    }
    error_pattern = "paid .*staff_boss_foreign_key .*staff_not_null .*staff_primary_key"
    with pytest.raises(ScriptError, match=error_pattern):
        run("INSERT INTO staff VALUES (2, 9, 0, NULL, 'b')")
    assert_rows(database.read("staff").select("id", "pay"), [(1, 1), (2, 1)])


def test_create_table_rejects_invalid_constraints(database, run):
    run("CREATE TABLE loose (id INT)")
    expected_errors = {
        "id INT REFERENCES loose": "loose has no primary key",
        "id INT REFERENCES nowhere (id)": "nowhere",
        "id INT, FOREIGN KEY (id) REFERENCES loose (id) ON UPDATE CASCADE": "cannot act ON UPDATE",
        "id INT REFERENCES loose (id) ON DELETE SET DEFAULT": "cannot act ON DELETE",
        "id INT PRIMARY KEY, n INT PRIMARY KEY": "only one primary key",
        "id INT UNIQUE, CHECK (unknown_column > 0)": "unknown_column",
    }
    for table_definition, error_pattern in expected_errors.items():
        with pytest.raises(ScriptError, match=error_pattern):
            run(f"CREATE TABLE t ({table_definition})")
    assert (database.names(), database.constraints()) == (["loose"], [])
    run(
        "ALTER TABLE loose ADD PRIMARY KEY (id); CREATE TABLE t (n INT REFERENCES loose)"
    )
    assert database.constraints()[-1].parent_columns == ["id"]


def test_delete_applies_referential_actions_atomically(database, run, tiny_slices):
    run("""
        CREATE TABLE staff AS FROM VALUES (1, NULL), (2, 1), (3, 2), (4, NULL) AS v(id, boss);
        CREATE TABLE desks AS FROM VALUES (7, 3), (7, 4) AS v(room, Holder);
        CREATE TABLE visits AS SELECT id AS n, 7 AS room, if(id < 20, 3, 4) AS Host FROM range(21);
        CREATE TABLE keys (
            holder INT REFERENCES staff (id) ON UPDATE NO ACTION ON DELETE RESTRICT NOT NULL);
        INSERT INTO keys VALUES (3);
        ALTER TABLE staff ADD FOREIGN KEY (boss) REFERENCES staff (id) ON DELETE CASCADE;
        ALTER TABLE desks ADD FOREIGN KEY (holder) REFERENCES staff (id) on delete cascade;
        ALTER TABLE visits ADD FOREIGN KEY (host, room) REFERENCES desks (holder, room)
            ON DELETE SET /* both */ NULL;
    """)
    with pytest.raises(ScriptError, match="break keys_holder_foreign_key"):
        run("DELETE FROM staff WHERE id = 1")
    with pytest.raises(ScriptError, match="break visits_host_room_foreign_key"):
        run("TRUNCATE TABLE desks")
    assert [database.read(table).count() for table in ("staff", "desks")] == [4, 2]

    run("DROP TABLE keys; DELETE FROM staff WHERE id = 1")
    assert_rows(database.read("staff"), [(4, None)])
    assert_rows(database.read("desks"), [(7, 4)])
    assert_rows(
        database.read("visits"), [*[(n, None, None) for n in range(20)], (20, 7, 4)]
    )


def test_insert_on_conflict_skips_or_upserts(database, run):
    result_df = run("""
        CREATE TABLE stock (n INT DEFAULT 1, Id INT PRIMARY KEY, code STRING UNIQUE);
        INSERT INTO stock VALUES (5, 1, 'a'), (5, 1, 'a'), (5, 2, NULL), (5, 3, NULL)
        ON CONFLICT DO NOTHING;
        INSERT INTO stock VALUES (9, 1, 'b'), (9, 4, 'a'), (9, 5, 'b') ON CONFLICT DO NOTHING;
        WITH new AS (VALUES (1, 'x'), (2, 'y'), (6, 'ON CONFLICT DO NOTHING'))
        INSERT INTO stock (id, code) SELECT * FROM new
        ON CONFLICT (id) DO UPDATE SET n = stock.n + excluded.n, code = excluded.code
        WHERE stock.code IS NOT NULL;
        FROM stock
    """)
    expected = [(6, 1, "x"), (5, 2, None), (5, 3, None), (9, 5, "b")]
    expected += [(1, 6, "ON CONFLICT DO NOTHING")]
    assert_rows(result_df, expected)
    expected_errors = {
        "(0, 7, 'c'), (0, 7, 'd') ON CONFLICT (id) DO UPDATE SET n = 0": "repeats a key",
        "(0, 7, 'x') ON CONFLICT (id) DO NOTHING": "stock_code_unique",
        "(0, 7, 'c') ON CONFLICT (n) DO NOTHING": "must name a unique",
        "(0, 7, 'c') ON CONFLICT DO UPDATE SET n = 0": "must name a unique",
    }
    for insert_suffix, error_pattern in expected_errors.items():
        with pytest.raises(ScriptError, match=error_pattern):
            run(f"INSERT INTO stock VALUES {insert_suffix}")
    assert database.names() == ["stock"]
    assert_rows(database.read("stock"), expected)


def test_add_and_drop_constraints(database, run):
    run(PETS)
    with pytest.raises(ScriptError, match="has_legs"):
        run("ALTER TABLE pets ADD CONSTRAINT has_legs NOT NULL (legs)")
    run("ALTER TABLE pets DROP CONSTRAINT owned; DELETE FROM owners; DROP TABLE pets")
    assert [constraint.name for constraint in database.constraints()] == [
        "owners_not_null"
    ]


def test_constraints_and_routines_persist_across_processes(
    database, run, save_scripts, tmp_path
):
    run(f"""{PETS}
        CREATE FUNCTION more(n INT) RETURNS INT RETURN n;
        CREATE FUNCTION grown() RETURNS TABLE (n INT) RETURN SELECT more(legs) FROM pets;
        CREATE OR REPLACE FUNCTION more(n INT) RETURNS INT RETURN n + 1;
    """)
    scripts_dir = save_scripts(job="INSERT INTO pets SELECT 3, 1, max(n) FROM grown()")
    database_args = [
        "--database",
        database.name,
        "--location",
        str(tmp_path / "it's kept"),
    ]
    assert (
        "would break even_legs (1 rows)"
        in run_command("scripts", scripts_dir, *database_args).stderr
    )


def test_drop_function_and_reset_remove_routines(database, run):
    run(
        "CREATE FUNCTION a() RETURN 1; CREATE FUNCTION b() RETURN 2; DROP FUNCTION a; SELECT b()"
    )
    assert list(database.routines()) == ["b"]
    database.reset()
    with pytest.raises(ScriptError, match="UNRESOLVED_ROUTINE"):
        run("SELECT b()")


def test_routine_reads_database_table_instead_of_temp_view(spark, database):
    database.save({"t": spark.range(2)})
    with named_tables(spark, {"t": spark.range(99)}):
        database.define(
            "CREATE FUNCTION f() RETURNS TABLE (n LONG) RETURN SELECT sum(id) FROM t"
        )
        assert_rows(database.sql("FROM f()"), [(1,)])
        assert spark.table("t").count() == 99
